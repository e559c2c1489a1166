"""Each rating system's latest pre-tournament list, maintained as ranking rows stream in.

The stateful aggregate keeps, per (Season, SystemName, TeamID), the team's latest list day
before the cut-off and its rank on that day; a later list replaces it. The snapshot is then
the teams whose latest day is their system's latest day, so a team left off the newest list
drops out. Late rows (earlier days arriving after later ones) never replace newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.schemas import RANKINGS, TOURNEY_CUTOFF_DAY
from tipoff.streaming.updates import latest_rows, run_until_caught_up, source_pattern

TEAM_LIST_KEY = ["Season", "SystemName", "TeamID"]


def ranking_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RANKINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(spark, source))


def latest_rank_updates(rankings: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Per team and system list: latest day before the cut-off and the rank on that day."""
    return (
        rankings.where(F.col("RankingDayNum") < F.lit(cutoff_day))
        .groupBy(*TEAM_LIST_KEY)
        .agg(
            F.max("RankingDayNum").alias("RankingDayNum"),
            F.max_by(F.col("OrdinalRank"), F.col("RankingDayNum")).alias("OrdinalRank"),
        )
    )


def snapshot_of_latest(latest: DataFrame) -> DataFrame:
    """Keep the teams on their system's latest list of the season."""
    days = latest.groupBy("Season", "SystemName").agg(F.max("RankingDayNum").alias("RankingDayNum"))
    # One row per season and system: a bounded broadcast.
    return latest.join(F.broadcast(days), on=["Season", "SystemName", "RankingDayNum"], how="left_semi").select(
        "Season", "SystemName", "TeamID", "RankingDayNum", "OrdinalRank"
    )


def streaming_ranking_snapshot(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
) -> DataFrame:
    """Catch up with `source` and return each system's latest pre-tournament list per season."""
    updates = latest_rank_updates(ranking_stream(spark, source, max_files_per_trigger), cutoff_day)
    run_until_caught_up(updates, f"{folder}/updates", f"{folder}/checkpoint")
    return snapshot_of_latest(latest_rows(spark, f"{folder}/updates", updates.schema, TEAM_LIST_KEY, ["RankingDayNum", "OrdinalRank"]))
