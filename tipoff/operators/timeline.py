"""What a season looked like at a given point: runs of wins, and the ranks known before each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.schemas import TEAM_SEASON


def longest_win_streak(rows: DataFrame) -> DataFrame:
    """(Season, TeamID, longest_streak, first_day, last_day, final_streak) from team rows (Season, DayNum, TeamID, OppID, Win).

    A team's rows are ordered by day, then opponent, then result. A run of wins is what lies between two losses, so its rows share the
    number of losses before them. That number is the total of earlier days plus a running total within the day, so a team with very
    many rows is handled day by day, not in one sort. Of equally long runs the earliest counts. A team that never won has 0 and no days.
    """
    loss = 1 - F.col("Win")
    days = rows.groupBy(*TEAM_SEASON, "DayNum").agg(F.sum(loss).alias("lost"))
    earlier = Window.partitionBy(*TEAM_SEASON).orderBy("DayNum").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("lost").over(earlier), F.lit(0)))
    same_day = Window.partitionBy(*TEAM_SEASON, "DayNum").orderBy("OppID", "Win").rowsBetween(Window.unboundedPreceding, 0)
    wins = rows.withColumn("within", F.sum(loss).over(same_day)).where("Win = 1").join(days, [*TEAM_SEASON, "DayNum"])
    runs = wins.groupBy(*TEAM_SEASON, (F.col("before") + F.col("within")).alias("losses")).agg(
        F.count(F.lit(1)).alias("length"), F.min("DayNum").alias("first_day"), F.max("DayNum").alias("last_day")
    )
    totals = days.groupBy(*TEAM_SEASON).agg(F.sum("lost").alias("lost"))
    longest = F.max(F.struct("length", -F.col("losses"), "first_day", "last_day"))
    final = F.max(F.when(F.col("losses") == F.col("lost"), F.col("length")))
    return totals.join(runs, TEAM_SEASON, "left").groupBy(*TEAM_SEASON).agg(longest.alias("top"), final.alias("final")).select(
        *TEAM_SEASON, F.coalesce("top.length", F.lit(0)).alias("longest_streak"), "top.first_day", "top.last_day", F.coalesce("final", F.lit(0)).alias("final_streak")
    )


def _ranks_by_team(rankings: DataFrame) -> DataFrame:
    """(Season, TeamID, lists): a team's ranks of the season as one array of (SystemName, rank, day, next).

    `next` is the day of the system's next list with that team. All steps use the partitioning of the first, so ranks are shuffled once.
    """
    listed = [*TEAM_SEASON, "SystemName"]
    lists = rankings.repartition(*TEAM_SEASON).groupBy(*listed, F.col("RankingDayNum").alias("day")).agg(F.min("OrdinalRank").alias("rank"))
    lists = lists.withColumn("next", F.lead("day").over(Window.partitionBy(*listed).orderBy("day")))
    return lists.groupBy(*TEAM_SEASON).agg(F.collect_list(F.struct("SystemName", "rank", "day", "next")).alias("lists"))


def rank_before_game(games: DataFrame, rankings: DataFrame) -> DataFrame:
    """(Season, DayNum, WTeamID, LTeamID, SystemName, WRank, WRankDay, LRank, LRankDay): both teams' latest ranks before each game.

    One row for each game row and each system that had ranked at least one of its teams. A list is in force from the day after it was
    published up to the day of the system's next list with that team. A list without the team leaves its last rank in force. A game
    first meets its winner's lists and takes the ranks in force along to its loser's, so it gets its row for each system only at the
    end, and those rows, many times the games, are never shuffled.
    """
    lists = _ranks_by_team(rankings)
    game = ["Season", "DayNum", "WTeamID", "LTeamID"]
    rows = games.select(*game)
    for side in "WL":
        in_force = F.filter("lists", lambda x: (x.day < F.col("DayNum")) & (x.next.isNull() | (x.next >= F.col("DayNum"))))
        rows = rows.join(lists.withColumnRenamed("TeamID", f"{side}TeamID"), ["Season", f"{side}TeamID"], "left").withColumn("lists", F.coalesce(in_force, F.array()))
        rows = rows.select("*", *[F.col(f"lists.{c}").alias(f"{side}{c}") for c in ("SystemName", "rank", "day")]).drop("lists")
    rows = rows.withColumn("SystemName", F.explode(F.array_union("WSystemName", "LSystemName")))
    of = lambda side, value: F.get(f"{side}{value}", F.nullif(F.array_position(f"{side}SystemName", F.col("SystemName")), F.lit(0)).cast("int") - 1)
    return rows.select(*game, "SystemName", of("W", "rank").alias("WRank"), of("W", "day").alias("WRankDay"), of("L", "rank").alias("LRank"), of("L", "day").alias("LRankDay"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

LONGEST_WIN_STREAK_SQL = """
WITH t AS (SELECT Season, DayNum, WTeamID AS TeamID, LTeamID AS OppID, 1 AS Win FROM games WHERE DayNum < 134
           UNION ALL SELECT Season, DayNum, LTeamID, WTeamID, 0 FROM games WHERE DayNum < 134),
o AS (SELECT *, sum(1 - Win) OVER (PARTITION BY Season, TeamID ORDER BY DayNum, OppID, Win ROWS UNBOUNDED PRECEDING) AS k,
             sum(1 - Win) OVER (PARTITION BY Season, TeamID) AS lost FROM t),
r AS (SELECT Season, TeamID, k, any_value(lost) AS lost, sum(Win) AS n, min(DayNum) FILTER (Win = 1) AS a, max(DayNum) FILTER (Win = 1) AS b
      FROM o GROUP BY Season, TeamID, k),
best AS (SELECT *, row_number() OVER (PARTITION BY Season, TeamID ORDER BY n DESC, k) AS place FROM r),
names AS (SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID)
SELECT b.Season, b.TeamID, names.TeamName, CAST(b.n AS BIGINT) AS longest_streak, b.a AS first_day, b.b AS last_day,
       CAST(coalesce((SELECT f.n FROM r f WHERE f.Season = b.Season AND f.TeamID = b.TeamID AND f.k = f.lost), 0) AS BIGINT) AS final_streak
FROM best b LEFT JOIN names ON names.TeamID = b.TeamID WHERE b.place = 1
"""

RANK_BEFORE_GAME_SQL = """
WITH g AS (SELECT row_number() OVER () AS id, Season, DayNum, WTeamID, LTeamID FROM games),
r AS (SELECT DISTINCT Season, RankingDayNum AS day, SystemName, TeamID, OrdinalRank AS rank FROM rankings),
w AS (SELECT g.id, r.SystemName, arg_max_null(r.rank, r.day) AS rank, max(r.day) AS day FROM g
      JOIN r ON r.Season = g.Season AND r.TeamID = g.WTeamID AND r.day < g.DayNum GROUP BY g.id, r.SystemName),
l AS (SELECT g.id, r.SystemName, arg_max_null(r.rank, r.day) AS rank, max(r.day) AS day FROM g
      JOIN r ON r.Season = g.Season AND r.TeamID = g.LTeamID AND r.day < g.DayNum GROUP BY g.id, r.SystemName),
b AS (SELECT coalesce(w.id, l.id) AS id, coalesce(w.SystemName, l.SystemName) AS SystemName, w.rank AS WRank, w.day AS WRankDay,
             l.rank AS LRank, l.day AS LRankDay FROM w FULL JOIN l ON w.id = l.id AND w.SystemName = l.SystemName)
SELECT g.Season, g.DayNum, g.WTeamID, g.LTeamID, b.SystemName, b.WRank, b.WRankDay, b.LRank, b.LRankDay FROM b JOIN g ON g.id = b.id
"""
