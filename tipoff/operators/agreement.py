"""How well rankings published before the tournament agree with its seeds and its results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.ratings import PRE_TOURNEY_RANKS_SQL, RANKING_SNAPSHOT_SQL
from tipoff.operators.tournament import PARSE_SEED_SQL, seed_numbers
from tipoff.schemas import RANK_FEATURE, SEED_FEATURE, TEAM_SEASON


def _position(value: str) -> Column:
    """Place in the season when sorted by `value`; equal values share the mean of their places. Null for null."""
    before = F.rank().over(Window.partitionBy("Season", "ranked").orderBy(value))
    equal = F.count(F.lit(1)).over(Window.partitionBy("Season", "ranked", value))
    return F.when(F.col("ranked"), before + (equal - 1) / 2)


def seed_rank_correlation(seeds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(Season, seeded_teams, ranked_teams, rank_correlation): Spearman's correlation of seeds and ranks.

    Only ranked teams enter the correlation, all brackets of a season together. It is null with
    fewer than two of them, or when all their seeds or all their ranks are equal.
    """
    teams = seed_numbers(seeds).join(snapshot, TEAM_SEASON, "left").withColumn("ranked", F.col(RANK_FEATURE).isNotNull())
    placed = teams.select("Season", "ranked", _position(SEED_FEATURE).alias("x"), _position(RANK_FEATURE).alias("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return placed.groupBy("Season").agg(
        F.count(F.lit(1)).alias("seeded_teams"), F.count_if("ranked").alias("ranked_teams"), F.round(correlation, 6).alias("rank_correlation")
    )


def ranking_accuracy(ranks: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """(SystemName, games, tied, correct, accuracy): how often the team a system ranked better won.

    `ranks` has each system's last list before the tournament. A game counts where the system ranks both
    teams; equal ranks are ties and take no part in the accuracy. Repeated game rows are one game. A
    system that ranks no tournament team keeps its row.
    """
    game = ["Season", "DayNum", "WTeamID"]
    games = tourney_results.groupBy(*game).agg(F.min("LTeamID").alias("LTeamID"))
    sides = games.select(*game, F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID"))
    rank_of = lambda won: F.max(F.when((F.col("TeamID") == F.col("WTeamID")) == won, F.col("OrdinalRank")))
    both = ranks.join(sides, TEAM_SEASON, "left").groupBy("SystemName", *game).agg(rank_of(True).alias("winner"), rank_of(False).alias("loser"))
    counts = both.groupBy("SystemName").agg(
        F.count(F.col("winner") + F.col("loser")).alias("games"),
        F.count_if(F.col("winner") == F.col("loser")).alias("tied"),
        F.count_if(F.col("winner") < F.col("loser")).alias("correct"),
    )
    return counts.withColumn("accuracy", F.try_divide("correct", F.col("games") - F.col("tied")))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

SEED_VS_RANK_SQL = f"""
WITH t AS (SELECT Season, TeamID, min(ncaatourneyseed) AS s FROM ({PARSE_SEED_SQL}) GROUP BY Season, TeamID),
j AS (SELECT t.Season, t.s, r.ELOratingatstartoftourney AS r FROM t LEFT JOIN ({RANKING_SNAPSHOT_SQL}) r USING (Season, TeamID)),
p AS (SELECT a.Season, (SELECT count(*) FILTER (b.s < a.s) + count(*) FILTER (b.s <= a.s) FROM j b WHERE b.Season = a.Season AND b.r IS NOT NULL) AS x,
             (SELECT count(*) FILTER (b.r < a.r) + count(*) FILTER (b.r <= a.r) FROM j b WHERE b.Season = a.Season) AS y
      FROM j a WHERE a.r IS NOT NULL),
c AS (SELECT Season, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS rank_correlation FROM p GROUP BY Season)
SELECT j.Season, count(*) AS seeded_teams, count(j.r) AS ranked_teams, any_value(c.rank_correlation) AS rank_correlation
FROM j LEFT JOIN c ON j.Season = c.Season GROUP BY j.Season
"""

RANKING_ACCURACY_SQL = f"""
WITH r AS ({PRE_TOURNEY_RANKS_SQL}),
g AS (SELECT DISTINCT Season, DayNum, WTeamID, LTeamID FROM tourney_results),
b AS (SELECT w.SystemName, w.OrdinalRank AS w, l.OrdinalRank AS l FROM g
      JOIN r w ON w.Season = g.Season AND w.TeamID = g.WTeamID
      JOIN r l ON l.Season = g.Season AND l.TeamID = g.LTeamID AND l.SystemName = w.SystemName
      WHERE w.OrdinalRank IS NOT NULL AND l.OrdinalRank IS NOT NULL)
SELECT s.SystemName, count(b.w) AS games, count(*) FILTER (b.w = b.l) AS tied, count(*) FILTER (b.w < b.l) AS correct,
       count(*) FILTER (b.w < b.l) / nullif(count(*) FILTER (b.w <> b.l), 0) AS accuracy
FROM (SELECT DISTINCT SystemName FROM r) s LEFT JOIN b ON b.SystemName = s.SystemName GROUP BY s.SystemName
"""
