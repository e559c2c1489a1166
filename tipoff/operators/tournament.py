"""Tournament fields, seeds and the label (tournament wins)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalar import seed_number
from tipoff.schemas import LABEL, SEED_FEATURE, TEAM_SEASON, TOURNEY_CUTOFF_DAY


def tourney_teams(seeds: DataFrame) -> DataFrame:
    """(Season, TeamID): the distinct seeded teams of each season."""
    return seeds.select(*TEAM_SEASON).distinct()


def parse_seed(seeds: DataFrame) -> DataFrame:
    """Seeds rows plus `ncaatourneyseed`, the first run of digits of `Seed`.

    Case and padding do not matter ('W01' and ' y11b ' give 1 and 11). A seed without a digit
    fails the job.
    """
    return seeds.withColumn(SEED_FEATURE, seed_number("Seed"))


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """(Season, TeamID, ncaatourneyseed), one row per seeded team and season.

    The inputs hold one seed per team and season; should a team hold several, the best
    (smallest) number is kept so that joins on the key never multiply rows.
    """
    return parse_seed(seeds).groupBy(*TEAM_SEASON).agg(F.min(SEED_FEATURE).alias(SEED_FEATURE))


def tourney_wins(tourney_results: DataFrame) -> DataFrame:
    """(Season, TeamID, TourneyWins): tournament games won, every row counted."""
    return tourney_results.groupBy("Season", F.col("WTeamID").alias("TeamID")).agg(
        F.count(F.lit(1)).alias(LABEL)
    )


def keep_tourney_teams(df: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rows of a (Season, TeamID) table whose team was seeded that season; columns unchanged."""
    return df.join(tourney_teams(seeds), on=TEAM_SEASON, how="left_semi")


def season_counts(games: DataFrame, seeds: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """(Season, tourney_teams, games): seeded teams and regular-season game rows per season."""
    teams = seeds.groupBy("Season").agg(F.count_distinct("TeamID").alias("tourney_teams"))
    played = (
        games.where(F.col("DayNum") < F.lit(cutoff_day)).groupBy("Season").agg(F.count(F.lit(1)).alias("games"))
    )
    return teams.join(played, on="Season", how="full").select(
        "Season",
        F.coalesce(F.col("tourney_teams"), F.lit(0)).cast("bigint").alias("tourney_teams"),
        F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NAMES_CTE = "SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID"

TOURNEY_TEAMS_SQL = f"""
WITH names AS ({_NAMES_CTE})
SELECT s.Season, s.TeamID, names.TeamName FROM (SELECT DISTINCT Season, TeamID FROM seeds) s
LEFT JOIN names USING (TeamID)
"""

PARSE_SEED_SQL = f"""
WITH names AS ({_NAMES_CTE})
SELECT s.Season, s.TeamID, s.Seed, CAST(regexp_extract(s.Seed, '([0-9]+)', 1) AS INTEGER) AS ncaatourneyseed,
       names.TeamName
FROM seeds s LEFT JOIN names USING (TeamID)
"""

TOURNEY_WINS_SQL = """
SELECT Season, WTeamID AS TeamID, count(*) AS TourneyWins FROM tourney_results GROUP BY Season, WTeamID
"""

SEASON_COUNTS_SQL = """
WITH t AS (SELECT Season, count(DISTINCT TeamID) AS tourney_teams FROM seeds GROUP BY Season),
g AS (SELECT Season, count(*) AS games FROM games WHERE DayNum < 134 GROUP BY Season)
SELECT coalesce(t.Season, g.Season) AS Season, coalesce(t.tourney_teams, 0) AS tourney_teams,
       coalesce(g.games, 0) AS games
FROM t FULL OUTER JOIN g ON t.Season = g.Season
"""
