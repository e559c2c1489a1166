"""Periodic runs against a plain search for every period, and the odd rows a table can hold."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tipoff.llm.periodic_runs import find_runs, repeated_stretches, runs_of


def plain_runs(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(words) // min_periods + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            size = i + p - start
            smaller = any(words[start : start + size - q] == words[start + q : start + size] for q in range(1, p))
            if size >= max(min_words, min_periods * p) and not smaller:
                found.append((start, size, p))
            i += 1
    return sorted(found, key=lambda x: (x[0], x[2]))


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 2), (9, 3)])
def test_equals_a_plain_search(min_words, min_periods):
    choose = random.Random(min_words)
    for _ in range(300):
        letters, words = choose.choice([1, 2, 3, 5]), []
        while len(words) < choose.randint(0, 120):
            words += [choose.randrange(letters) for _ in range(choose.randint(1, 12))] * choose.randint(1, 8)
        want = plain_runs(words, min_words, min_periods)
        assert runs_of(words, min_words, min_periods) == want
        # The stretches that are searched hold every run.
        begin, end = repeated_stretches(np.array(words, np.uint64), np.array([0, len(words)]), min_words // min_periods, min_periods)
        parts = [(a + s, n, p) for a, b in zip(begin, end) for s, n, p in runs_of(words[a:b], min_words, min_periods)]
        assert sorted(parts, key=lambda x: (x[0], x[2])) == want


def test_odd_rows(spark):
    long = "x y " * 150_000 + "end"
    texts = [None, "", " \n", "one", "a b c " * 8, "a b c " * 8, "é\u00a0é z " * 12 + "q", "a " * 23, long]
    df = spark.createDataFrame([(None if i == 5 else i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    got = {r.n_words if r.doc_id is None else r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(df).collect()}
    assert got[0] == got[1] == got[2] == (0, [], "")
    assert got[3] == (1, [], "one")
    assert got[4] == got[24] == (24, [(0, 24, 3)], "a b c")
    assert got[6] == (25, [(0, 24, 2)], "é\u00a0é z q")  # a no-break space does not end a word
    assert got[7] == (23, [], " ".join("a" * 23))
    assert got[8] == (300_001, [(0, 300_000, 2)], "x y end")
    assert find_runs(df.where("false")).collect() == []
