"""Pre-game averages and drift of distributions: made-up examples and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.shuffles import shuffled
from tipoff import jobs
from tipoff.operators import averages
from tipoff.schemas import SEASON_MEAN_COLUMNS


def test_averages_look_back_only(spark):
    games = [(3, 70), (5, 80), (5, 66), (9, 90)]
    rows = spark.createDataFrame([(1, d, 7, 8, 1, s) for d, s in games], "Season int, DayNum int, TeamID long, OppID long, Win int, TeamScore int")
    rows = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in SEASON_MEAN_COLUMNS if c != "TeamScore"])
    got = sorted((r.DayNum, r.games_before, r.TeamScore or 0, r.Pace) for r in averages.pregame_averages(rows).collect())
    assert got == [(3, 0, 0, None), (5, 1, 70, None), (5, 1, 70, None), (9, 3, 72, None)]


def test_team_rows_are_shuffled_once_as_stored(spark, sf0001):
    averaged = jobs.pregame_averages(spark, sf0001)
    rows, size = shuffled(averaged)
    assert rows == averaged.count() and size <= 400 * rows


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.pregame_averages, averages.PREGAME_AVERAGES_SQL), (jobs.feature_drift, jobs.FEATURE_DRIFT_SQL)],
    ids=["pregame_averages", "feature_drift"],
)
def test_matches_reference_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        assert_same(job(spark, folder), sql, folder)
