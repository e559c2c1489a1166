"""Situational win rates per team and season.

Overall, venue and top-opponent rates are conditional means of `Win` in one aggregate, so they
share a single shuffle of partial rows. An empty split scores 0, the same as losing every game
in it. Recent form takes each team's last n games with a row_number filter, which Spark
evaluates partly before the shuffle (each map task keeps at most n rows per team).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.games import WINNER_PERSPECTIVE_SQL, LOSER_PERSPECTIVE_SQL
from tipoff.operators.ratings import TOP_K_RANKED_SQL
from tipoff.schemas import TEAM_SEASON

LAST_N = 10
VENUES = {"homewinperc": "H", "awaywinperc": "A", "neutwinperc": "N"}


def _rate(condition: Column | None) -> Column:
    win = F.col("Win").cast("double")
    value = win if condition is None else F.when(condition, win)
    return F.coalesce(F.avg(value), F.lit(0.0))


def overall_rate_agg() -> Column:
    return F.avg(F.col("Win").cast("double")).alias("allgameswinperc")


def venue_rate_aggs() -> list[Column]:
    """Share of wins at home, away and on neutral sites; the venue match is exact."""
    return [_rate(F.col("TeamLoc") == F.lit(v)).alias(name) for name, v in VENUES.items()]


def top_opponent_rate_agg(flag: str = "OppTop100") -> Column:
    return _rate(F.col(flag)).alias("winpercVSseloTop100")


def last_n_games(rows: DataFrame, n: int = LAST_N) -> DataFrame:
    """(Season, TeamID, recency, DayNum, OppID, Win): each team's last n games, 1 = latest.

    Order: DayNum, then OppID, then Win, all descending; repeated rows take separate positions.
    """
    w = Window.partitionBy(*TEAM_SEASON).orderBy(
        F.col("DayNum").desc(), F.col("OppID").desc(), F.col("Win").desc()
    )
    return (
        rows.select(*TEAM_SEASON, "DayNum", "OppID", "Win")
        .withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= F.lit(n))
        .select(*TEAM_SEASON, "recency", "DayNum", "OppID", "Win")
    )


def win_pct_last_n(rows: DataFrame, n: int = LAST_N) -> DataFrame:
    """(Season, TeamID, last10gameswinperc): share of the last n games won (all when fewer)."""
    return (
        last_n_games(rows, n)
        .groupBy(*TEAM_SEASON)
        .agg(F.avg(F.col("Win").cast("double")).alias("last10gameswinperc"))
    )


def win_rates(rows_flagged: DataFrame, n: int = LAST_N, flag: str = "OppTop100") -> DataFrame:
    """All six rates per (Season, TeamID), from team rows that carry the top-opponent flag."""
    rates = rows_flagged.groupBy(*TEAM_SEASON).agg(
        overall_rate_agg(), *venue_rate_aggs(), top_opponent_rate_agg(flag)
    )
    recent = win_pct_last_n(rows_flagged, n)
    return rates.join(recent, on=TEAM_SEASON, how="left").select(
        *TEAM_SEASON,
        "allgameswinperc",
        "homewinperc",
        "awaywinperc",
        "neutwinperc",
        F.coalesce(F.col("last10gameswinperc"), F.lit(0.0)).alias("last10gameswinperc"),
        "winpercVSseloTop100",
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TEAM_ROWS = f"({WINNER_PERSPECTIVE_SQL} UNION ALL {LOSER_PERSPECTIVE_SQL})"

WIN_PCT_OVERALL_SQL = f"""
SELECT Season, TeamID, avg(Win::DOUBLE) AS allgameswinperc FROM {_TEAM_ROWS} GROUP BY Season, TeamID
"""

WIN_PCT_BY_VENUE_SQL = f"""
SELECT Season, TeamID,
  coalesce(avg(Win::DOUBLE) FILTER (WHERE TeamLoc = 'H'), 0.0) AS homewinperc,
  coalesce(avg(Win::DOUBLE) FILTER (WHERE TeamLoc = 'A'), 0.0) AS awaywinperc,
  coalesce(avg(Win::DOUBLE) FILTER (WHERE TeamLoc = 'N'), 0.0) AS neutwinperc
FROM {_TEAM_ROWS} GROUP BY Season, TeamID
"""

LAST_N_GAMES_SQL = f"""
SELECT Season, TeamID, recency, DayNum, OppID, Win FROM (
  SELECT Season, TeamID, DayNum, OppID, Win,
    CAST(row_number() OVER (PARTITION BY Season, TeamID ORDER BY DayNum DESC, OppID DESC, Win DESC)
         AS INTEGER) AS recency
  FROM {_TEAM_ROWS}
) WHERE recency <= 10
"""

WIN_PCT_LAST_N_SQL = f"""
SELECT Season, TeamID, avg(Win::DOUBLE) AS last10gameswinperc FROM ({LAST_N_GAMES_SQL}) GROUP BY Season, TeamID
"""

FLAG_TOP_OPPONENTS_SQL = f"""
SELECT tr.Season, tr.DayNum, tr.TeamID, tr.OppID, tr.Win, (t.TeamID IS NOT NULL) AS OppTop100
FROM {_TEAM_ROWS} tr LEFT JOIN ({TOP_K_RANKED_SQL}) t ON tr.Season = t.Season AND tr.OppID = t.TeamID
"""

WIN_PCT_VS_TOP_K_SQL = f"""
SELECT Season, TeamID, coalesce(avg(Win::DOUBLE) FILTER (WHERE OppTop100), 0.0) AS winpercVSseloTop100
FROM ({FLAG_TOP_OPPONENTS_SQL}) GROUP BY Season, TeamID
"""

WIN_PERCENTAGES_SQL = f"""
WITH names AS (SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID)
SELECT o.Season, o.TeamID, names.TeamName, o.allgameswinperc, v.homewinperc, v.awaywinperc,
       v.neutwinperc, l.last10gameswinperc, t.winpercVSseloTop100
FROM ({WIN_PCT_OVERALL_SQL}) o
JOIN ({WIN_PCT_BY_VENUE_SQL}) v USING (Season, TeamID)
JOIN ({WIN_PCT_LAST_N_SQL}) l USING (Season, TeamID)
JOIN ({WIN_PCT_VS_TOP_K_SQL}) t USING (Season, TeamID)
LEFT JOIN names ON o.TeamID = names.TeamID
"""
