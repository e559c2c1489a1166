"""Near-duplicates in very large groups, with made-up words."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tipoff.llm.similar_sets import _link_block, similar_documents


def test_three_thousand_near_copies(spark):
    choose = random.Random(8)
    word = lambda: "".join(choose.choice("abcdefghij") for _ in range(7))
    base = [word() for _ in range(120)]
    texts = []
    for _ in range(3000):  # two of them differ in at most 10 of 116 shingles
        copy = base.copy()
        copy[choose.randrange(120)] = word()
        texts.append(copy)
    texts += [base[:60] + [word() for _ in range(60)] for _ in range(400)]  # half of each text is the same
    texts += [base[:6]] * 500 + [[*base[:5], word()] for _ in range(500)]  # few shingles: equal, or half of them shared
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert {got[i] for i in range(3000)} == {0}
    assert all(got[i] == i for i in range(3000, 3400))
    assert {got[i] for i in range(3400, 3900)} == {3400}
    assert all(got[i] == i for i in range(3900, 4400))


def test_a_block_gives_fewer_links_than_documents():
    rng = np.random.default_rng(1)
    base = np.unique(rng.integers(0, 2**63, 200, np.uint64))
    sets = [np.unique(np.where(rng.random(len(base)) < 0.02, rng.integers(0, 2**63, len(base), np.uint64), base)) for _ in range(300)]
    ids = np.arange(300)
    table = pa.table({"node": ids, "component": ids, "asks": np.ones(300, bool), "shingles": pa.array([x.tobytes() for x in sets], pa.binary())})
    links = _link_block(80)(table)
    assert len(links) == 299
