"""Regular-season games restated per team, and the per-game metrics computed on them.

A game row holds a winner and a loser. Most statistics are per team, so every game is turned
into two team rows: one from the winner's side (Win 1) and one from the loser's (Win 0), with
`Team*` columns for the side itself and `Opp*` columns for its opponent. Both rows come out of
one scan of the games table through a two-element array that is inlined, instead of two scans
glued by a union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalar import flip_venue, ratio
from tipoff.operators.teams import attach_team_names
from tipoff.schemas import BOX, TOURNEY_CUTOFF_DAY

# Weight of free-throw attempts in the possession estimate.
FREE_THROW_POSSESSION_WEIGHT = 0.4

TEAM_ROW_COLUMNS = (
    ["Season", "DayNum", "TeamID", "OppID", "TeamScore", "OppScore", "TeamLoc", "Win"]
    + [f"Team{x}" for x in BOX]
    + [f"Opp{x}" for x in BOX]
)


def filter_regular_season(games: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Games played before the tournament cut-off day; every row kept as stored, repeats included."""
    return games.where(F.col("DayNum") < F.lit(cutoff_day))


def regular_season_with_names(
    games: DataFrame, names: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY
) -> DataFrame:
    """Regular-season games with `WTeamName` and `LTeamName` looked up for both ids."""
    out = filter_regular_season(games, cutoff_day)
    out = attach_team_names(out, names, "WTeamID", "WTeamName")
    out = attach_team_names(out, names, "LTeamID", "LTeamName")
    return out.select(*games.columns, "WTeamName", "LTeamName")


def _side(team: str, opp: str, win: int, venue: Column) -> list[Column]:
    cols = [
        F.col("Season").alias("Season"),
        F.col("DayNum").alias("DayNum"),
        F.col(f"{team}TeamID").alias("TeamID"),
        F.col(f"{opp}TeamID").alias("OppID"),
        F.col(f"{team}Score").alias("TeamScore"),
        F.col(f"{opp}Score").alias("OppScore"),
        venue.alias("TeamLoc"),
        F.lit(win).cast("int").alias("Win"),
    ]
    cols += [F.col(f"{team}{x}").alias(f"Team{x}") for x in BOX]
    cols += [F.col(f"{opp}{x}").alias(f"Opp{x}") for x in BOX]
    return cols


def winner_perspective(games: DataFrame) -> DataFrame:
    """Each game from the winner's side; the venue is the stored `WLoc`, unchanged."""
    return games.select(_side("W", "L", 1, F.col("WLoc")))


def loser_perspective(games: DataFrame) -> DataFrame:
    """Each game from the loser's side; the venue is the winner's venue flipped."""
    return games.select(_side("L", "W", 0, flip_venue("WLoc")))


def team_rows(games: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Two team rows per game row (winner first), from a single pass over `games`.

    Equal to the union of `winner_perspective` and `loser_perspective`. With `columns`, only
    those team-row columns are built: the optimizer cannot prune fields out of the inlined
    structs, so naming them is what keeps the other game columns out of the scan.
    """
    wanted = set(columns) if columns is not None else set(TEAM_ROW_COLUMNS)

    def side(team: str, opp: str, win: int, venue: Column) -> Column:
        cols = _side(team, opp, win, venue)
        return F.struct(*[c for c, name in zip(cols, TEAM_ROW_COLUMNS) if name in wanted])

    winner = side("W", "L", 1, F.col("WLoc"))
    loser = side("L", "W", 0, flip_venue("WLoc"))
    return games.select(F.inline(F.array(winner, loser)))


def team_games(games: DataFrame, names: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Regular-season team rows with `TeamName` and `OppName`."""
    rows = team_rows(filter_regular_season(games, cutoff_day))
    rows = attach_team_names(rows, names, "TeamID", "TeamName")
    rows = attach_team_names(rows, names, "OppID", "OppName")
    return rows.select(*TEAM_ROW_COLUMNS, "TeamName", "OppName")


def shooting_percentage_columns() -> dict[str, Column]:
    """Made over attempted for field goals, three-pointers and free throws, both sides."""
    out: dict[str, Column] = {}
    for side in ("Team", "Opp"):
        out[f"{side}FGPct"] = ratio(f"{side}FGM", f"{side}FGA")
        out[f"{side}3PPct"] = ratio(f"{side}FGM3", f"{side}FGA3")
        out[f"{side}FTPct"] = ratio(f"{side}FTM", f"{side}FTA")
    return out


def possession_columns(weight: float = FREE_THROW_POSSESSION_WEIGHT) -> dict[str, Column]:
    """Estimated possessions of both sides, FGA - OR + TO + weight * FTA, and the pace."""

    def poss(side: str) -> Column:
        return (
            F.col(f"{side}FGA") - F.col(f"{side}OR") + F.col(f"{side}TO")
        ).cast("double") + F.lit(weight) * F.col(f"{side}FTA").cast("double")

    team, opp = poss("Team"), poss("Opp")
    return {"TeamPoss": team, "OppPoss": opp, "Pace": (team + opp) / F.lit(2.0)}


def efficiency_columns(weight: float = FREE_THROW_POSSESSION_WEIGHT) -> dict[str, Column]:
    """Points per possession for and against, effective field-goal rate and turnover rate."""
    p = possession_columns(weight)
    return {
        "TeamOE": ratio(F.col("TeamScore"), p["TeamPoss"]),
        "TeamDE": ratio(F.col("OppScore"), p["OppPoss"]),
        "Team_eFGPct": ratio(
            F.col("TeamFGM").cast("double") + F.lit(0.5) * F.col("TeamFGM3").cast("double"),
            F.col("TeamFGA"),
        ),
        "TeamTORate": ratio(F.col("TeamTO"), p["TeamPoss"]),
    }


def per_game_metric_columns(weight: float = FREE_THROW_POSSESSION_WEIGHT) -> dict[str, Column]:
    """All 13 per-game metrics, keyed by output name, in table order."""
    out = shooting_percentage_columns()
    out.update(possession_columns(weight))
    eff = efficiency_columns(weight)
    return {
        **{k: out[k] for k in shooting_percentage_columns()},
        "TeamPoss": out["TeamPoss"],
        "OppPoss": out["OppPoss"],
        "TeamOE": eff["TeamOE"],
        "TeamDE": eff["TeamDE"],
        "Team_eFGPct": eff["Team_eFGPct"],
        "TeamTORate": eff["TeamTORate"],
        "Pace": out["Pace"],
    }


def with_per_game_metrics(
    rows: DataFrame, weight: float = FREE_THROW_POSSESSION_WEIGHT, metrics: list[str] | None = None
) -> DataFrame:
    """Team rows plus the per-game metrics (all 13, or those named)."""
    columns = per_game_metric_columns(weight)
    if metrics is not None:
        columns = {k: v for k, v in columns.items() if k in metrics}
    return rows.withColumns(columns)


GAME_SIDE_KEY = ["Season", "DayNum", "TeamID", "OppID", "Win"]


def _possession_inputs(side: str) -> list[str]:
    return [f"{side}FGA", f"{side}OR", f"{side}TO", f"{side}FTA"]


# The team-row columns each per-game metric is computed from.
METRIC_INPUTS = {
    "TeamFGPct": ["TeamFGM", "TeamFGA"],
    "Team3PPct": ["TeamFGM3", "TeamFGA3"],
    "TeamFTPct": ["TeamFTM", "TeamFTA"],
    "OppFGPct": ["OppFGM", "OppFGA"],
    "Opp3PPct": ["OppFGM3", "OppFGA3"],
    "OppFTPct": ["OppFTM", "OppFTA"],
    "TeamPoss": _possession_inputs("Team"),
    "OppPoss": _possession_inputs("Opp"),
    "TeamOE": ["TeamScore", *_possession_inputs("Team")],
    "TeamDE": ["OppScore", *_possession_inputs("Opp")],
    "Team_eFGPct": ["TeamFGM", "TeamFGM3", "TeamFGA"],
    "TeamTORate": _possession_inputs("Team"),
    "Pace": [*_possession_inputs("Team"), *_possession_inputs("Opp")],
}


def regular_season_team_rows(
    games: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY, columns: list[str] | None = None
) -> DataFrame:
    """Regular-season team rows with the per-game metrics: the base of every team statistic.

    With `columns`, the result holds just those team-row and metric columns (in that order),
    and the games scan reads just the columns they are computed from.
    """
    games = filter_regular_season(games, cutoff_day)
    if columns is None:
        return with_per_game_metrics(team_rows(games))
    metrics = [c for c in columns if c in METRIC_INPUTS]
    base = {c for c in columns if c not in METRIC_INPUTS}
    for m in metrics:
        base.update(METRIC_INPUTS[m])
    unknown = base - set(TEAM_ROW_COLUMNS)
    if unknown:
        raise ValueError(f"unknown team-row columns {sorted(unknown)}")
    rows = team_rows(games, [c for c in TEAM_ROW_COLUMNS if c in base])
    return with_per_game_metrics(rows, metrics=metrics).select(*columns)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the game-level queries, over views named after the input tables.

_W_TO_TEAM = ", ".join(f"W{x} AS Team{x}" for x in BOX) + ", " + ", ".join(f"L{x} AS Opp{x}" for x in BOX)
_L_TO_TEAM = ", ".join(f"L{x} AS Team{x}" for x in BOX) + ", " + ", ".join(f"W{x} AS Opp{x}" for x in BOX)
_FLIP_SQL = "CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END"

WINNER_PERSPECTIVE_SQL = f"""
SELECT Season, DayNum, WTeamID AS TeamID, LTeamID AS OppID, WScore AS TeamScore,
       LScore AS OppScore, WLoc AS TeamLoc, CAST(1 AS INTEGER) AS Win, {_W_TO_TEAM}
FROM games WHERE DayNum < 134
"""

LOSER_PERSPECTIVE_SQL = f"""
SELECT Season, DayNum, LTeamID AS TeamID, WTeamID AS OppID, LScore AS TeamScore,
       WScore AS OppScore, {_FLIP_SQL} AS TeamLoc, CAST(0 AS INTEGER) AS Win, {_L_TO_TEAM}
FROM games WHERE DayNum < 134
"""

FLIP_VENUE_SQL = f"SELECT DISTINCT WLoc, {_FLIP_SQL} AS LossLoc FROM games"

# Team rows plus the per-game metrics, as a CTE body other reference queries build on.
TEAM_ROWS_WITH_METRICS_SQL = f"""
SELECT *,
  TeamFGM::DOUBLE / NULLIF(TeamFGA, 0) AS TeamFGPct,
  TeamFGM3::DOUBLE / NULLIF(TeamFGA3, 0) AS Team3PPct,
  TeamFTM::DOUBLE / NULLIF(TeamFTA, 0) AS TeamFTPct,
  OppFGM::DOUBLE / NULLIF(OppFGA, 0) AS OppFGPct,
  OppFGM3::DOUBLE / NULLIF(OppFGA3, 0) AS Opp3PPct,
  OppFTM::DOUBLE / NULLIF(OppFTA, 0) AS OppFTPct,
  (TeamFGA - TeamOR + TeamTO)::DOUBLE + 0.4::DOUBLE * TeamFTA AS TeamPoss,
  (OppFGA - OppOR + OppTO)::DOUBLE + 0.4::DOUBLE * OppFTA AS OppPoss,
  TeamScore::DOUBLE / NULLIF((TeamFGA - TeamOR + TeamTO)::DOUBLE + 0.4::DOUBLE * TeamFTA, 0) AS TeamOE,
  OppScore::DOUBLE / NULLIF((OppFGA - OppOR + OppTO)::DOUBLE + 0.4::DOUBLE * OppFTA, 0) AS TeamDE,
  (TeamFGM::DOUBLE + 0.5::DOUBLE * TeamFGM3) / NULLIF(TeamFGA, 0) AS Team_eFGPct,
  TeamTO::DOUBLE / NULLIF((TeamFGA - TeamOR + TeamTO)::DOUBLE + 0.4::DOUBLE * TeamFTA, 0) AS TeamTORate,
  (((TeamFGA - TeamOR + TeamTO)::DOUBLE + 0.4::DOUBLE * TeamFTA)
   + ((OppFGA - OppOR + OppTO)::DOUBLE + 0.4::DOUBLE * OppFTA)) / 2.0::DOUBLE AS Pace
FROM ({WINNER_PERSPECTIVE_SQL} UNION ALL {LOSER_PERSPECTIVE_SQL})
"""

_NAMES_CTE = "SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID"

FILTER_REGULAR_SEASON_SQL = f"""
WITH names AS ({_NAMES_CTE})
SELECT g.*, w.TeamName AS WTeamName, l.TeamName AS LTeamName
FROM games g LEFT JOIN names w ON g.WTeamID = w.TeamID LEFT JOIN names l ON g.LTeamID = l.TeamID
WHERE g.DayNum < 134
"""

TEAM_GAMES_SQL = f"""
WITH names AS ({_NAMES_CTE}),
tr AS ({WINNER_PERSPECTIVE_SQL} UNION ALL {LOSER_PERSPECTIVE_SQL})
SELECT tr.*, t.TeamName AS TeamName, o.TeamName AS OppName
FROM tr LEFT JOIN names t ON tr.TeamID = t.TeamID LEFT JOIN names o ON tr.OppID = o.TeamID
"""

SHOOTING_PERCENTAGES_SQL = f"""
SELECT Season, DayNum, TeamID, OppID, Win, TeamFGPct, Team3PPct, TeamFTPct, OppFGPct, Opp3PPct, OppFTPct
FROM ({TEAM_ROWS_WITH_METRICS_SQL})
"""

POSSESSIONS_AND_PACE_SQL = f"""
SELECT Season, DayNum, TeamID, OppID, Win, TeamPoss, OppPoss, Pace FROM ({TEAM_ROWS_WITH_METRICS_SQL})
"""

EFFICIENCY_METRICS_SQL = f"""
SELECT Season, DayNum, TeamID, OppID, Win, TeamOE, TeamDE, Team_eFGPct, TeamTORate
FROM ({TEAM_ROWS_WITH_METRICS_SQL})
"""
