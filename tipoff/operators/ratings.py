"""Pre-tournament ranking snapshots, top-k lists and opponent flags.

`rankings` is the largest input. Every operator here first filters it with predicates that
reach the Parquet scan (system and day), then reduces it with partial aggregates. The small
tables that are broadcast have a size bound that does not grow with the data: one row per
season, one row per season and system, or k rows per season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.schemas import RANK_FEATURE, TOURNEY_CUTOFF_DAY

SNAPSHOT_SYSTEM = "SEL"
TOP_K = 100


def latest_ranking_day(rankings: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """(Season, RankingDayNum): the last publication day before the cut-off over all systems."""
    return (
        rankings.where(F.col("RankingDayNum") < F.lit(cutoff_day))
        .groupBy("Season")
        .agg(F.max("RankingDayNum").alias("RankingDayNum"))
    )


def ranking_snapshot(
    rankings: DataFrame,
    system: str = SNAPSHOT_SYSTEM,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
) -> DataFrame:
    """(Season, TeamID, ELOratingatstartoftourney): `system`'s ranks on the season's last list day.

    The day is chosen over all systems before `system` is looked at, so a season in which
    `system` did not publish on that day has no rows. Identical repeated rows count once.
    The rank is an ordinal position (lower is better), not a rating.
    """
    days = latest_ranking_day(rankings, cutoff_day)
    lists = rankings.where(
        (F.col("SystemName") == F.lit(system)) & (F.col("RankingDayNum") < F.lit(cutoff_day))
    ).select("Season", "RankingDayNum", "TeamID", "OrdinalRank")
    # One row per season: a bounded broadcast.
    on_day = lists.join(F.broadcast(days), on=["Season", "RankingDayNum"], how="left_semi")
    return on_day.select(
        "Season", "TeamID", F.col("OrdinalRank").alias(RANK_FEATURE)
    ).distinct()


def top_k_ranked(snapshot: DataFrame, k: int = TOP_K) -> DataFrame:
    """(Season, TeamID, OrdinalRank, position): per season the k best ranks, ties to smaller id.

    A row count, not a rank threshold. The filter on row_number lets Spark keep only the
    first k rows per season in each map task before the shuffle.
    """
    w = Window.partitionBy("Season").orderBy(F.col(RANK_FEATURE).asc(), F.col("TeamID").asc())
    return (
        snapshot.where(F.col(RANK_FEATURE).isNotNull())
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(k))
        .select("Season", "TeamID", F.col(RANK_FEATURE).alias("OrdinalRank"), "position")
    )


def flag_top_opponents(rows: DataFrame, top: DataFrame, flag: str = "OppTop100") -> DataFrame:
    """Team rows plus `flag`: whether the opponent is in that season's top list; never null."""
    marks = top.select("Season", F.col("TeamID").alias("OppID"), F.lit(True).alias(flag))
    # At most k rows per season: a bounded broadcast.
    return rows.join(F.broadcast(marks), on=["Season", "OppID"], how="left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def pre_tourney_ranks(rankings: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Each system's last list before the cut-off, per season: one row per listed team.

    (Season, SystemName, TeamID, RankingDayNum, OrdinalRank); identical rows count once.
    """
    before = rankings.where(F.col("RankingDayNum") < F.lit(cutoff_day))
    days = before.groupBy("Season", "SystemName").agg(F.max("RankingDayNum").alias("RankingDayNum"))
    # One row per season and system: a bounded broadcast.
    last_lists = before.join(
        F.broadcast(days), on=["Season", "SystemName", "RankingDayNum"], how="left_semi"
    )
    return last_lists.select(
        "Season", "SystemName", "TeamID", "RankingDayNum", "OrdinalRank"
    ).distinct()


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

LATEST_RANKING_DAY_SQL = """
SELECT Season, max(RankingDayNum) AS RankingDayNum FROM rankings WHERE RankingDayNum < 134 GROUP BY Season
"""

_SNAPSHOT_BODY = f"""
SELECT DISTINCT r.Season, r.TeamID, r.OrdinalRank AS ELOratingatstartoftourney
FROM rankings r JOIN ({LATEST_RANKING_DAY_SQL}) d
  ON r.Season = d.Season AND r.RankingDayNum = d.RankingDayNum
WHERE r.SystemName = 'SEL'
"""

RANKING_SNAPSHOT_SQL = f"""
WITH s AS ({_SNAPSHOT_BODY}),
names AS (SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID)
SELECT s.Season, s.TeamID, s.ELOratingatstartoftourney, names.TeamName FROM s LEFT JOIN names USING (TeamID)
"""

TOP_K_RANKED_SQL = f"""
SELECT Season, TeamID, OrdinalRank, position FROM (
  SELECT Season, TeamID, ELOratingatstartoftourney AS OrdinalRank,
         CAST(row_number() OVER (PARTITION BY Season ORDER BY ELOratingatstartoftourney, TeamID) AS INTEGER)
           AS position
  FROM ({_SNAPSHOT_BODY}) WHERE ELOratingatstartoftourney IS NOT NULL
) WHERE position <= 100
"""

PRE_TOURNEY_RANKS_SQL = """
WITH d AS (SELECT Season, SystemName, max(RankingDayNum) AS RankingDayNum FROM rankings
           WHERE RankingDayNum < 134 GROUP BY Season, SystemName)
SELECT DISTINCT r.Season, r.SystemName, r.TeamID, r.RankingDayNum, r.OrdinalRank
FROM rankings r JOIN d ON r.Season = d.Season AND r.SystemName = d.SystemName
  AND r.RankingDayNum = d.RankingDayNum
"""
