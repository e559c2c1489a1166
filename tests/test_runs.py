"""Runs for chosen seasons: what they store, what they replace, and that running again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.shuffles import shuffled
from tipoff import jobs
from tipoff.operators import averages, games
from tipoff.plans import runs
from tipoff.plans.runs import BATCH_TABLES, batch_run, season_run
from tipoff.sources.inputs import TABLE_NAMES


def as_csv(spark, source: str, target: str) -> str:
    for name in TABLE_NAMES:
        writer = spark.read.parquet(f"{source}/{name}.parquet").write.option("header", True)
        writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{target}/{name}.csv")
    return target


def test_season_run(spark, odd, tmp_path):
    folder = f"{tmp_path}/run"
    counts = {(r.Season, r.stage): r.row_count for r in season_run(spark, odd, folder, [2015, 2016, 1999]).collect()}
    assert len(counts) == 36 and {counts[1999, s] for y, s in counts if y == 1999} == {0}
    jobs_of = {
        "tourney_teams": jobs.tourney_teams, "reg_season_filtered": jobs.filter_regular_season, "game_df_transformed": jobs.team_games,
        "game_df_metrics": jobs.team_games, "team_averages": jobs.season_averages, "game_df_opp_averages": jobs.join_opponent_averages,
        "game_df_differentials": jobs.opponent_differentials, "adjusted_stats": jobs.average_differentials,
        "win_percentages": jobs.win_percentages, "elo_rank": jobs.ranking_snapshot, "seeds": jobs.parse_seed, "features_season": jobs.season_features,
    }
    for stage, job in jobs_of.items():
        wanted = {r.Season: r["count"] for r in job(spark, odd).groupBy("Season").count().collect()}
        assert [counts[y, stage] for y in (2015, 2016)] == [wanted.get(y, 0) for y in (2015, 2016)], stage

    # Running one season again, now from CSV, changes no count and leaves the other as it was.
    before = sorted(map(tuple, spark.read.parquet(f"{folder}/team_averages").where("Season = 2015").collect()), key=repr)
    again = season_run(spark, as_csv(spark, odd, f"{tmp_path}/csv"), folder, [2016], "csv")
    assert {(2016, r.stage): r.row_count for r in again.collect()} == {k: v for k, v in counts.items() if k[0] == 2016}
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/team_averages").where("Season = 2015").collect()), key=repr) == before
    assert spark.read.option("header", True).csv(f"{folder}/features_csv").count() == counts[2016, "features_season"]


def test_only_stored_counts_go_to_opponents(spark, sf0001):
    """The per-game metrics are worked out after the rows have met their opponents' means, so they are not shuffled."""
    rows = games.team_rows(games.filter_regular_season(spark.read.parquet(f"{sf0001}/games.parquet")))
    full = games.with_per_game_metrics(rows)
    means = averages.season_averages(full)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        wide, slim = averages.join_opponent_averages(full, means), runs._metrics_and_opponents(rows, means)
        assert slim.columns == wide.columns
        assert shuffled(slim)[1] < 0.9 * shuffled(wide)[1]
        key = ["Season", "DayNum", "TeamID", "OppID", "TeamOE", "Pace"]
        assert sorted(map(tuple, slim.select(key).collect()), key=repr) == sorted(map(tuple, wide.select(key).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_batch_run(spark, sf0001, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in BATCH_TABLES[1:]}
    first = {r.table_name: tuple(r)[1:] for r in batch_run(spark, sf0001, paths, [2015, 2016]).collect()}
    assert {r.table_name: tuple(r)[1:] for r in batch_run(spark, sf0001, paths, [2015, 2016]).collect()} == first
    rows = jobs.season_features(spark, sf0001, [2015, 2016]).count()
    assert [first[t][0] for t in BATCH_TABLES] == [rows, rows, rows, 59, rows]
    assert [first[t][1] for t in BATCH_TABLES[:4]] == [63, 63, 63, 60] and 5 <= first["final_features"][1] <= 63
    assert first["features_nan_filled"][2] == first["features_standardized"][2] == first["final_features"][2] == 0
    final = spark.read.option("header", True).csv(paths["final_features"])
    assert final.columns[:3] == ["Season", "TeamID", "TeamName"] and final.columns[-1] == "TourneyWins"
    assert {r.Season for r in final.select(F.col("Season").cast("int")).distinct().collect()} == {2015, 2016}
    with pytest.raises(ValueError, match="features_final"):
        batch_run(spark, sf0001, {"features_final": "x"})
