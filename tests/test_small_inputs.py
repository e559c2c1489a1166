"""Results on small tables written out here: missing values, single seasons, empty stages and late rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tipoff import jobs
from tipoff.operators.summaries import approx_quartiles_of_columns, joint_histogram, pair_histograms
from tipoff.plans.features import restrict_seasons
from tipoff.sources.inputs import TABLE_NAMES, read_inputs
from tipoff.sources.stages import load_stage, save_stage
from tipoff.streaming.games_stream import streaming_season_averages, streaming_win_rates


def copy_tables(spark, source, target, **changes):
    """The tables of `source`, each changed by the function of its name, in a new folder."""
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        changes.get(name, lambda df: df)(table).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_missing_values_have_no_bin(spark):
    df = spark.createDataFrame([(2020, 0.0, 5), (2020, 10.0, None), (2020, 4.0, 9)], "Season int, a double, b int")
    got = {tuple(r)[1:] for r in pair_histograms(df, ["a", "b"], ["Season"], 10).collect()}
    assert got == {
        ("a", "a", 0, 0, 1), ("a", "a", 4, 4, 1), ("a", "a", 9, 9, 1),
        ("b", "b", 0, 0, 1), ("b", "b", 9, 9, 1),
        ("a", "b", 0, 0, 1), ("a", "b", 4, 9, 1),
        ("b", "a", 0, 0, 1), ("b", "a", 9, 4, 1),
    }
    assert {tuple(r) for r in joint_histogram(df, "a", "b", ["Season"], 10).collect()} == {(2020, 0, 0, 1), (2020, 4, 9, 1)}


def test_quartiles_take_the_nearest_position(spark):
    df = spark.createDataFrame([(1, float(i)) for i in range(8)], "g int, v double")
    row = approx_quartiles_of_columns(df, ["v"], ["g"]).first()
    assert (row.n, row.q1, row.q3) == (8, 2.0, 5.0)  # positions 1.75 and 5.25
    assert row.median in (3.0, 4.0)


def test_one_season(spark, sf0001, tmp_path):
    one = lambda df: df.where("Season = 2015")
    folder = copy_tables(spark, sf0001, tmp_path / "in", seeds=one, tourney_results=one, games=one, rankings=one)
    expected = sorted(map(tuple, jobs.season_features(spark, sf0001, seasons=[2015]).collect()))
    assert expected and sorted(map(tuple, jobs.union_seasons(spark, folder).collect())) == expected
    assert restrict_seasons(read_inputs(spark, folder), []).games.isEmpty()


def test_csv_inputs_and_a_named_export(spark, sf0001, tmp_path):
    for name in TABLE_NAMES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        writer = table.write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(f"{tmp_path}/in/{name}.csv")
    path = f"{tmp_path}/out"
    got = jobs.export_features(spark, f"{tmp_path}/in", path, [2016], "csv")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.season_features(spark, sf0001, [2016]).collect()))
    assert spark.read.option("header", True).csv(path).count() == got.count()


def test_stages_without_rows(spark, sf0001, tmp_path):
    folder = copy_tables(spark, sf0001, tmp_path / "in", rankings=lambda df: df.where("SystemName <> 'SEL'"))
    table = jobs.compile_features(spark, folder)
    assert table.count() == jobs.season_features(spark, sf0001).count()
    empty = spark.createDataFrame([], "Season int, TeamID bigint")
    save_stage(empty, f"{tmp_path}/stage")
    assert load_stage(spark, f"{tmp_path}/stage", empty.schema).collect() == []


def test_only_later_games(spark, sf0001, tmp_path):
    late = lambda df: df.withColumn("DayNum", F.lit(140))
    folder = copy_tables(spark, sf0001, tmp_path / "in", games=late, rankings=lambda df: df.where("Season = 2003"))
    source = f"{folder}/games.parquet"
    assert streaming_season_averages(spark, source, f"{tmp_path}/averages").collect() == []
    assert streaming_win_rates(spark, source, f"{tmp_path}/rates").collect() == []
    counts = {r.Season: r for r in jobs.approx_team_counts(spark, folder).collect()}
    assert len(counts) == 24 and {r.game_teams for r in counts.values()} == {0.0}
