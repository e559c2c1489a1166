"""Draws from very many things, windows whose short hashes agree, and credentials in four languages."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tipoff.llm import mixture, personal_data, repeated_passages
from tipoff.llm.packed import unpack_all


@pytest.mark.parametrize("total, rest, count", [(30, 50, 20), (30, 50, 70), (3, 200, 90), (1, 1, 1), (7, 2, 4)])
def test_draws_follow_the_exact_distribution(total, rest, count):
    random, n = np.random.default_rng(5), 20_000
    seen = np.bincount([mixture.drawn_of_many(total, rest, count, random) for _ in range(n)], minlength=total + 1) / n
    want = [math.comb(total, k) * math.comb(rest, count - k) / math.comb(total + rest, count) if k <= count else 0 for k in range(total + 1)]
    assert np.abs(seen - want).max() < 5 * 0.5 / n**0.5


def test_draws_from_very_many_are_possible_and_centred():
    random = np.random.default_rng(5)
    for total, rest, count in [(3, 2 * 10**9, 10**9), (10**12, 3 * 10**12, 2 * 10**12), (2 * 10**9, 3, 10**9), (10**10, 10**10, 1024)]:
        drawn = np.array([mixture.drawn_of_many(total, rest, count, random) for _ in range(2000)], float)
        share = total / (total + rest)
        spread = (count * share * (1 - share) * (1 - count / (total + rest))) ** 0.5
        assert drawn.min() >= max(0, count - rest) and drawn.max() <= min(total, count)
        assert abs(drawn.mean() - count * share) < 5 * spread / 2000**0.5 and drawn.std() == pytest.approx(spread, rel=0.1)


def test_shards_of_a_huge_mixture_add_up():
    totals = np.array([3, 2 * 10**9])
    shards = -(-int(totals.sum()) // mixture.SHARD_SLOTS)
    before, counts = mixture.shard_draw(totals, shards - 1, shards, 17)
    assert (counts >= 0).all() and (before + counts == totals).all()


def test_different_windows_with_equal_short_hashes_do_not_match():
    """Three documents: all hashes are equal, but the second document's window is another one."""
    one = lambda doc, check: [(np.array([5], np.uint64), np.array([doc]), np.array([0], np.int32), np.array([check], np.uint64))]
    batches = [repeated_passages._sent(one(doc, check), 4, True) for doc, check in ((1, 8), (2, 9), (3, 8))]
    found = repeated_passages._compare(4, True)(pa.Table.from_batches(batches))
    assert unpack_all(found["docs"].to_pylist(), np.int64).tolist() == [3]


def test_credentials_in_four_languages(spark):
    # Made-up credentials.
    cases = {"password: hunter22": "hunter22", "Passwort: Sommer7!x": "Sommer7!x", "KENNWORT = geheim": "geheim", "le mot de passe : soleil9": "soleil9"}
    cases |= {"Contraseña: gato123": "gato123", "Schlüssel: a1b2": "a1b2", "clé: x9y8": "x9y8", "la clave: paciencia": None, "der Schlüssel: Geduld": None}
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    got = {text: [text[x.start : x.end] for r in found if r.doc_id == i for x in r.added] for i, text in enumerate(cases)}
    assert got == {text: [want] * (want is not None) for text, want in cases.items()}
