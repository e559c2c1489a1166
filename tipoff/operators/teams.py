"""Team display names.

`teams` can hold several rows per id (repeats and older spellings). A name lookup therefore
reduces it to one row per id first, keeping the greatest name in code-point order, so that a
join on it never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_names(teams: DataFrame) -> DataFrame:
    """(TeamID, TeamName): one row per id, the greatest stored name, exactly as stored."""
    return teams.groupBy("TeamID").agg(F.max("TeamName").alias("TeamName"))


def attach_team_names(
    df: DataFrame, names: DataFrame, id_col: str = "TeamID", name_col: str = "TeamName"
) -> DataFrame:
    """Left-join a name column for `id_col`; unknown ids get null.

    The name table holds one row per team, so the planner broadcasts it while it is under the
    broadcast threshold and falls back to a shuffle join beyond it.
    """
    lookup = names.select(F.col("TeamID").alias(id_col), F.col("TeamName").alias(name_col))
    return df.join(lookup, on=id_col, how="left")


def team_ids_in_use(
    games: DataFrame, tourney_results: DataFrame, seeds: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Distinct TeamID over both sides of games and tournament results, seeds and rankings."""
    ids = (
        games.select(F.col("WTeamID").alias("TeamID"))
        .unionByName(games.select(F.col("LTeamID").alias("TeamID")))
        .unionByName(tourney_results.select(F.col("WTeamID").alias("TeamID")))
        .unionByName(tourney_results.select(F.col("LTeamID").alias("TeamID")))
        .unionByName(seeds.select("TeamID"))
        .unionByName(rankings.select("TeamID"))
    )
    return ids.distinct()


def names_of_teams_in_use(
    games: DataFrame,
    teams: DataFrame,
    rankings: DataFrame,
    tourney_results: DataFrame,
    seeds: DataFrame,
) -> DataFrame:
    """Every team id used anywhere in the inputs with its display name (null when unknown)."""
    return attach_team_names(team_ids_in_use(games, tourney_results, seeds, rankings), team_names(teams))


TEAM_NAMES_SQL = """
SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID
"""

ATTACH_TEAM_NAMES_SQL = f"""
WITH ids AS (
  SELECT WTeamID AS TeamID FROM games UNION SELECT LTeamID FROM games
  UNION SELECT WTeamID FROM tourney_results UNION SELECT LTeamID FROM tourney_results
  UNION SELECT TeamID FROM seeds UNION SELECT TeamID FROM rankings
), names AS ({TEAM_NAMES_SQL})
SELECT ids.TeamID, names.TeamName FROM ids LEFT JOIN names USING (TeamID)
"""
