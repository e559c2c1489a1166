"""Agreement of rankings with seeds and results: made-up examples with known answers, and reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tipoff import jobs
from tipoff.operators import agreement


def test_seed_rank_correlation(spark):
    seeds = spark.createDataFrame([(1, s, t) for t, s in enumerate(["W01", " x01 ", "Y02", "Z03", "Z04"])] + [(2, "W01", 7)], "Season int, Seed string, TeamID long")
    ranks = spark.createDataFrame([(1, t, r) for t, r in enumerate([4, 9, 7, 30])], "Season int, TeamID long, ELOratingatstartoftourney int")
    got = sorted(tuple(r) for r in agreement.seed_rank_correlation(seeds, ranks).collect())
    assert got == [(1, 5, 4, 0.632456), (2, 1, 0, None)]


def test_ranking_accuracy(spark):
    games = spark.createDataFrame([(1, 136, 1, 2), (1, 136, 1, 2), (1, 136, 3, 4), (1, 136, 5, 6), (1, 136, 7, 8)], "Season int, DayNum int, WTeamID long, LTeamID long")
    ranks = [(1, "AAA", t, r) for t, r in enumerate([3, 8, 5, 5, 9, 2, 4, None], 1)] + [(1, "BBB", 99, 1)]
    ranks = spark.createDataFrame(ranks, "Season int, SystemName string, TeamID long, OrdinalRank int")
    assert sorted(tuple(r) for r in agreement.ranking_accuracy(ranks, games).collect()) == [("AAA", 3, 1, 1, 0.5), ("BBB", 0, 0, 0, None)]


@pytest.mark.parametrize(
    "job, sql", [(jobs.seed_vs_rank, agreement.SEED_VS_RANK_SQL), (jobs.ranking_accuracy, agreement.RANKING_ACCURACY_SQL)], ids=["seed_vs_rank", "ranking_accuracy"]
)
def test_matches_reference_sql(spark, odd, sf001, job, sql):
    for folder in (odd, sf001):
        assert_same(job(spark, folder), sql, folder, abs_tol=2e-6)
