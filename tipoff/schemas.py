"""Declared schemas of the five inputs and the fixed column lists of the feature table.

Every input is bound by column name and cast to these types, whatever the storage format
delivers. Team ids are 64-bit because ids can exceed 2^31.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
BIGINT = LongType()
STRING = StringType()

# The 13 box-score counts of one side of a game, in delivery order: field goals, three-pointers
# and free throws made and attempted, offensive and defensive rebounds, assists, turnovers,
# steals, blocks and personal fouls.
BOX = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]

# Key of every per-team, per-season table.
TEAM_SEASON = ["Season", "TeamID"]

# Day from which games count as post-season; the regular season is every day below it.
TOURNEY_CUTOFF_DAY = 134


def _game_fields() -> list[tuple[str, DataType]]:
    fields: list[tuple[str, DataType]] = [
        ("Season", INT),
        ("DayNum", INT),
        ("WTeamID", BIGINT),
        ("WScore", INT),
        ("LTeamID", BIGINT),
        ("LScore", INT),
        ("WLoc", STRING),
        ("NumOT", INT),
    ]
    fields += [(f"W{x}", INT) for x in BOX]
    fields += [(f"L{x}", INT) for x in BOX]
    return fields


def _struct(fields: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


GAMES = _struct(_game_fields())
TOURNEY_RESULTS = _struct(_game_fields())
TEAMS = _struct(
    [("TeamID", BIGINT), ("TeamName", STRING), ("FirstD1Season", INT), ("LastD1Season", INT)]
)
RANKINGS = _struct(
    [
        ("Season", INT),
        ("RankingDayNum", INT),
        ("SystemName", STRING),
        ("TeamID", BIGINT),
        ("OrdinalRank", INT),
    ]
)
SEEDS = _struct([("Season", INT), ("Seed", STRING), ("TeamID", BIGINT)])

INPUT_SCHEMAS: dict[str, StructType] = {
    "games": GAMES,
    "teams": TEAMS,
    "rankings": RANKINGS,
    "tourney_results": TOURNEY_RESULTS,
    "seeds": SEEDS,
}

# Per-game shooting fractions, named with "Pct" so that the names need no quoting in SQL.
SHOOTING_PCT = ["TeamFGPct", "Team3PPct", "TeamFTPct", "OppFGPct", "Opp3PPct", "OppFTPct"]

# The 41 season means of a team, in table order: scores, the 26 box counts, the six shooting
# fractions, both possession estimates, efficiencies, effective field-goal and turnover rates,
# and pace.
SEASON_MEAN_COLUMNS = (
    ["TeamScore", "OppScore"]
    + [f"Team{x}" for x in BOX]
    + [f"Opp{x}" for x in BOX]
    + SHOOTING_PCT
    + ["TeamPoss", "OppPoss", "TeamOE", "TeamDE", "Team_eFGPct", "TeamTORate", "Pace"]
)

# The 17 opponent-adjusted differentials, in table order.
DIFFERENTIAL_COLUMNS = (
    ["PointsScoredDiff", "PointsAllowedDiff"] + [f"{x}Diff" for x in BOX] + ["OE_diff", "DE_diff"]
)

WIN_RATE_COLUMNS = [
    "allgameswinperc",
    "homewinperc",
    "awaywinperc",
    "neutwinperc",
    "last10gameswinperc",
    "winpercVSseloTop100",
]

RANK_FEATURE = "ELOratingatstartoftourney"
SEED_FEATURE = "ncaatourneyseed"
LABEL = "TourneyWins"

# The 59 model features in table order: seed, six win rates, pre-tournament rank, the 32 score,
# box and shooting means, and the 17 differentials.
_TEAM_SIDE = [
    "FGM", "FGA", "FGPct", "FGM3", "FGA3", "3PPct", "FTM", "FTA", "FTPct",
    "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF",
]
FEATURES = (
    [SEED_FEATURE]
    + WIN_RATE_COLUMNS
    + [RANK_FEATURE, "TeamScore", "OppScore"]
    + [f"Team{x}" for x in _TEAM_SIDE]
    + [f"Opp{x}" for x in _TEAM_SIDE]
    + DIFFERENTIAL_COLUMNS
)

# Full feature table: identifiers, the 59 features and the label.
FEATURE_TABLE_COLUMNS = ["Season", "TeamID", "TeamName"] + FEATURES + [LABEL]

# Score and box means, and count differentials, that the feature table stores as whole numbers.
ROUND_WHOLE_COLUMNS = (
    ["TeamScore", "OppScore"]
    + [f"Team{x}" for x in BOX]
    + [f"Opp{x}" for x in BOX]
    + DIFFERENTIAL_COLUMNS[:15]
)

# Means of ratios that are first rounded to six places, then kept to three decimals.
ROUND_3DP_RATIO_COLUMNS = SHOOTING_PCT + ["OE_diff", "DE_diff"]

# Feature columns that a missing value fills with the column mean instead of zero.
MEAN_IMPUTED = ["TeamFGPct", "Team3PPct", "TeamFTPct", RANK_FEATURE]
