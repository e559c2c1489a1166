"""Runs for chosen seasons, from named inputs to named outputs.

`season_run` stores every stage of the feature table per season, so that a season can be computed again on its own and its stages can be
inspected. `batch_run` writes the tables of the batch preparation for a model where the caller wants them. Both take Parquet or headed CSV
inputs and may be run again: they replace what they write, and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import averages as avg_ops
from tipoff.operators import games as game_ops
from tipoff.operators.ratings import flag_top_opponents, ranking_snapshot, top_k_ranked
from tipoff.operators.teams import attach_team_names, team_names
from tipoff.operators.tournament import parse_seed, tourney_teams
from tipoff.operators.win_rates import win_rates
from tipoff.plans.features import restrict_seasons, season_features
from tipoff.plans.model_ready import model_ready_features
from tipoff.schemas import FEATURES
from tipoff.session import new_run_folder
from tipoff.sources.inputs import Inputs, read_inputs
from tipoff.sources.stages import export_square_matrix, load_stage, read_table_back, save_seasons, write_table

#: The tables that `batch_run` writes.
BATCH_TABLES = ["features_concatenated", "features_nan_filled", "features_standardized", "corr_matrix", "final_features"]


def _metrics_and_opponents(rows: DataFrame, averages: DataFrame) -> DataFrame:
    """Team rows with the per-game metrics and their opponents' season means.

    Rows go to their opponents' partitions as stored counts; the metrics are worked out there.
    """
    joined = avg_ops.join_opponent_averages(rows, averages)
    own, metrics = len(rows.columns), list(game_ops.per_game_metric_columns())
    return game_ops.with_per_game_metrics(joined).select(*joined.columns[:own], *metrics, *joined.columns[own:])


def _stage_plans(inputs: Inputs, stored: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How each stage is computed, in order. `stored` reads an earlier one back."""
    names = team_names(inputs.teams)
    named = lambda df: attach_team_names(df, names)
    snapshot = lambda: ranking_snapshot(inputs.rankings)
    return {
        "tourney_teams": lambda: named(tourney_teams(inputs.seeds)),
        "reg_season_filtered": lambda: game_ops.regular_season_with_names(inputs.games, names),
        "game_df_transformed": lambda: game_ops.team_games(inputs.games, names),
        "game_df_metrics": lambda: game_ops.with_per_game_metrics(stored("game_df_transformed")),
        "team_averages": lambda: named(avg_ops.season_averages(stored("game_df_metrics"))),
        "game_df_opp_averages": lambda: _metrics_and_opponents(stored("game_df_transformed"), stored("team_averages")),
        "game_df_differentials": lambda: avg_ops.opponent_differentials(stored("game_df_opp_averages")),
        "adjusted_stats": lambda: named(avg_ops.average_differentials(stored("game_df_differentials"))),
        "win_percentages": lambda: named(win_rates(flag_top_opponents(stored("game_df_transformed"), top_k_ranked(snapshot())))),
        "elo_rank": lambda: named(snapshot()),
        "seeds": lambda: named(parse_seed(inputs.seeds)),
        "features_season": lambda: season_features(inputs),
    }


def season_run(spark: SparkSession, data_dir: str, folder: str | None = None, seasons: list[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """(Season, stage, row_count) of the twelve stage tables of each season, as read back from `folder`.

    `seasons` are all that `games` holds when None. `folder` gets one table a stage, partitioned by Season, where other seasons stay
    as they were, and the run's feature table as headed CSV under `features_csv`. It is a new run folder by default.
    """
    inputs = read_inputs(spark, data_dir, fmt)
    if seasons is None:
        seasons = [r.Season for r in inputs.games.select("Season").distinct().collect()]
    inputs, seasons = restrict_seasons(inputs, seasons), sorted(set(seasons))
    folder = folder or new_run_folder(spark, "season_run")
    schemas = {}
    stored = lambda stage: load_stage(spark, f"{folder}/{stage}", schemas[stage]).where(F.col("Season").isin(seasons))
    asked = spark.createDataFrame([(s,) for s in seasons], "Season int")
    counts = []
    for stage, plan in _stage_plans(inputs, stored).items():
        table = plan()
        schemas[stage] = table.schema
        save_seasons(table, f"{folder}/{stage}", seasons)
        rows = stored(stage).groupBy("Season").agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(asked.join(F.broadcast(rows), "Season", "left").select("Season", F.lit(stage).alias("stage"), F.coalesce("row_count", F.lit(0)).alias("row_count")))
    write_table(stored("features_season"), f"{folder}/features_csv", "csv", replace=True)
    report = counts[0]
    for more in counts[1:]:
        report = report.union(more)
    return report


def batch_run(
    spark: SparkSession, data_dir: str, paths: dict[str, str] | None = None, seasons: list[int] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """(table_name, row_count, column_count, null_count) of the five tables of the batch preparation, as read back.

    `paths` names the place of any of `BATCH_TABLES`; the others go to a new run folder. All are headed CSV. Means, scales and
    correlations are those of the chosen seasons (all that `games` holds when None).
    """
    folder = new_run_folder(spark, "batch_run")
    unknown = set(paths or {}) - set(BATCH_TABLES)
    if unknown:
        raise ValueError(f"batch_run writes {BATCH_TABLES}, not {sorted(unknown)}")
    paths = {name: f"{folder}/{name}" for name in BATCH_TABLES} | (paths or {})
    run = model_ready_features(spark, read_inputs(spark, data_dir, fmt), f"{folder}/stages", seasons)
    tables = dict(zip(BATCH_TABLES, [run.features, run.filled, run.standardized, None, run.final]))
    report = None
    for name, table in tables.items():
        if table is None:
            back = export_square_matrix(run.correlation, FEATURES, paths[name], replace=True)
        else:
            write_table(table, paths[name], "csv", replace=True)
            back = read_table_back(spark, paths[name], table.schema, "csv")
        nulls = sum(F.count_if(F.col(f"`{c}`").isNull()) for c in back.columns)
        counts = back.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(back.columns)).alias("column_count"), nulls.alias("null_count"))
        counts = counts.select(F.lit(name).alias("table_name"), "*")
        report = counts if report is None else report.union(counts)
    return report
