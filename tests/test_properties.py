"""Jobs without an exact reference statement: sketches within their stated error, the square
matrix export against the long matrix, the model against a mean-only baseline, and results on a
table where one team holds a third of all games."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duckdb_result
from tipoff import jobs
from tipoff.operators import win_rates
from tipoff.plans import features
from tipoff.schemas import FEATURES
from tipoff.sources.inputs import TABLE_NAMES


def test_approx_quartiles_within_rank_error(spark, sf001):
    got = jobs.approx_box_stats(spark, sf001).toPandas()
    rates = duckdb_result(win_rates.WIN_PERCENTAGES_SQL, sf001)
    assert len(got) == rates["Season"].nunique() * 4
    for row in got.itertuples(index=False):
        values = sorted(rates.loc[rates["Season"] == row.Season, row.column_name].dropna())
        n = len(values)
        assert row.n == n
        assert row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            positions = [i for i, v in enumerate(values) if math.isclose(v, q, abs_tol=1e-12)]
            assert positions, (row, p)
            # Where no whole position lies within the rank error, the nearest one is right.
            nearest = min(abs(i - p * (n - 1)) for i in range(n))
            assert min(abs(i - p * (n - 1)) for i in positions) <= max(0.01 * n, nearest) + 1e-9, (row, p)


def test_approx_team_counts_within_two_percent(spark, sf001):
    got = {r.Season: r for r in jobs.approx_team_counts(spark, sf001).collect()}
    exact = duckdb_result(
        """
        WITH g AS (SELECT Season, WTeamID AS t FROM games WHERE DayNum < 134
                   UNION ALL SELECT Season, LTeamID FROM games WHERE DayNum < 134),
        gc AS (SELECT Season, count(DISTINCT t) AS n FROM g GROUP BY Season),
        rc AS (SELECT Season, count(DISTINCT TeamID) AS n FROM rankings GROUP BY Season)
        SELECT coalesce(gc.Season, rc.Season) AS Season, coalesce(gc.n, 0) AS g, coalesce(rc.n, 0) AS r
        FROM gc FULL JOIN rc ON gc.Season = rc.Season
        """,
        sf001,
    )
    assert set(got) == set(exact["Season"])
    for e in exact.itertuples(index=False):
        for est, true in ((got[e.Season].game_teams, e.g), (got[e.Season].ranked_teams, e.r)):
            assert est == 0 if true == 0 else abs(est - true) <= 0.02 * true


def test_square_matrix_export_matches_long_matrix(spark, odd):
    square = jobs.export_corr_matrix(spark, odd)
    assert square.columns == ["feature", *FEATURES]
    rows = square.collect()
    assert [r["feature"] for r in rows] == FEATURES
    long = {(r.feature_a, r.feature_b): r.r for r in jobs.correlation_matrix(spark, odd).collect()}
    for r in rows:
        for b in FEATURES:
            want = long[(r["feature"], b)]
            got = r[b]
            assert (got is None) == (want is None), (r["feature"], b)
            if got is not None:
                assert math.isclose(got, want, abs_tol=1e-12)
                assert math.isclose(got, rows[FEATURES.index(b)][r["feature"]], abs_tol=1e-12)
        if r[r["feature"]] is not None:
            assert r[r["feature"]] == 1.0


@pytest.fixture(scope="module")
def hot_team_dir(spark, odd):
    """The odd tables plus games in which one made-up team plays: it then holds over a third
    of all game rows, in every season, on repeated days and against repeated opponents."""
    root = tempfile.mkdtemp(prefix="tipoff-hot-team-")
    for name in TABLE_NAMES:
        if name != "games":
            spark.read.parquet(os.path.join(odd, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    games = spark.read.parquet(os.path.join(odd, "games.parquet"))
    seeded = spark.read.parquet(os.path.join(odd, "seeds.parquet")).select("TeamID").first()["TeamID"]
    copies = games.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    hot = copies.withColumn("WTeamID", F.when(F.col("_copy") == 0, F.lit(seeded)).otherwise(F.col("WTeamID"))).withColumn(
        "LTeamID", F.when(F.col("_copy") > 0, F.lit(seeded)).otherwise(F.col("LTeamID"))
    ).where((F.col("WTeamID") != F.col("LTeamID"))).drop("_copy")
    games.unionByName(hot).write.parquet(os.path.join(root, "games.parquet"))
    return root


def test_hot_team_holds_a_third_of_the_games(spark, hot_team_dir):
    counts = duckdb_result(
        """SELECT max(n) * 3 >= sum(n) AS hot FROM
           (SELECT t, count(*) AS n FROM (SELECT WTeamID AS t FROM games UNION ALL SELECT LTeamID FROM games) GROUP BY t)""",
        hot_team_dir,
    )
    assert bool(counts["hot"][0])


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.season_features, features.SEASON_FEATURES_SQL),
        (jobs.win_percentages, win_rates.WIN_PERCENTAGES_SQL),
        (jobs.last_n_games, win_rates.LAST_N_GAMES_SQL),
    ],
    ids=["season_features", "win_percentages", "last_n_games"],
)
def test_results_with_a_hot_team(spark, hot_team_dir, job, sql):
    assert_same(job(spark, hot_team_dir), sql, hot_team_dir)
