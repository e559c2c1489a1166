"""The feature table: one row per seeded team and season, for all seasons in one plan.

From the five raw inputs it computes, per tournament team and season, its season means, its
opponent-adjusted differentials, six situational win rates, its pre-tournament rank and seed,
and the label (tournament games won), then rounds them as the model expects.

Plan shape, which holds at any data size:

* `games` is read in three passes, each with the day filter pushed into Parquet; each game
  becomes two team rows through one inline generator.
* Pass 1, all teams: one hash aggregate with map-side partial aggregation gives the season
  means and the overall, venue and top-opponent win rates. Its result (one row per team and
  season) is checkpointed, because it is used twice: as the features themselves and as the
  opponents' means of pass 2.
* Pass 2, seeded teams only: team rows are semi-joined to the seeded teams before the join to
  the opponents' means and the differential aggregate, so that shuffle carries only them.
* Pass 3, seeded teams only, five narrow columns: the last n games by a row_number filter
  that Spark applies partly before the shuffle (at most n rows per team and map task).
* Ranking work filters `rankings` to the pre-tournament days at the scan; the broadcast
  tables are bounded by the number of seasons (or k per season).
* The final joins are between per-team-season tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions.scalar import round_3dp, round_whole
from tipoff.operators.averages import (
    OPPONENT_DIFFERENTIALS_SQL,
    SEASON_AVERAGES_SQL,
    adjusted_statistics,
    adjusted_statistics_by_team,
    season_mean_aggs,
)
from tipoff.operators.games import filter_regular_season, regular_season_team_rows, team_rows
from tipoff.operators.ratings import (
    RANKING_SNAPSHOT_SQL,
    SNAPSHOT_SYSTEM,
    TOP_K,
    flag_top_opponents,
    ranking_snapshot,
    top_k_ranked,
)
from tipoff.operators.teams import attach_team_names, team_names
from tipoff.operators.tournament import seed_numbers, tourney_teams, tourney_wins
from tipoff.operators.win_rates import (
    LAST_N,
    WIN_PERCENTAGES_SQL,
    overall_rate_agg,
    top_opponent_rate_agg,
    venue_rate_aggs,
    win_pct_last_n,
)
from tipoff.schemas import (
    DIFFERENTIAL_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    LABEL,
    RANK_FEATURE,
    ROUND_3DP_RATIO_COLUMNS,
    ROUND_WHOLE_COLUMNS,
    SEASON_MEAN_COLUMNS,
    SEED_FEATURE,
    TEAM_SEASON,
    TOURNEY_CUTOFF_DAY,
    WIN_RATE_COLUMNS,
)
from tipoff.session import checkpointed
from tipoff.sources.inputs import Inputs


def restrict_seasons(inputs: Inputs, seasons: list[int] | None) -> Inputs:
    """The inputs limited to the chosen seasons (all when None, none for an empty list); teams stay whole."""
    if seasons is None:
        return inputs

    def keep(df: DataFrame) -> DataFrame:
        return df.where(F.col("Season").isin(list(seasons)))

    return Inputs(
        games=keep(inputs.games),
        teams=inputs.teams,
        rankings=keep(inputs.rankings),
        tourney_results=keep(inputs.tourney_results),
        seeds=keep(inputs.seeds),
    )


def feature_table_projection() -> list[Column]:
    """The 63 output columns in table order, with the feature table's rounding and types."""
    whole = set(ROUND_WHOLE_COLUMNS)
    ratio3 = set(ROUND_3DP_RATIO_COLUMNS)
    rates = set(WIN_RATE_COLUMNS)
    cols: list[Column] = []
    for c in FEATURE_TABLE_COLUMNS:
        if c in whole:
            cols.append(round_whole(c).alias(c))
        elif c in ratio3:
            cols.append(round_3dp(c, pre_round=True).alias(c))
        elif c in rates:
            cols.append(round_3dp(c).alias(c))
        elif c in (SEED_FEATURE, RANK_FEATURE):
            cols.append(F.col(c).cast("int").alias(c))
        elif c == LABEL:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c))
        else:
            cols.append(F.col(c))
    return cols


def team_season_summary(
    inputs: Inputs,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
    system: str = SNAPSHOT_SYSTEM,
    top_k: int = TOP_K,
) -> tuple[DataFrame, DataFrame]:
    """(summary, snapshot): every team's season means and aggregate win rates, and the rank snapshot.

    The summary comes from one pass over the games: each team row is flagged against the
    season's top-k list (a broadcast of at most k rows per season) and a single hash aggregate
    on (Season, TeamID) with map-side partial aggregation yields the 41 means and the overall,
    venue and top-opponent win rates. It holds one row per team and season, is needed twice
    (as the teams' own figures and as their opponents' means), and is therefore written below
    the session's checkpoint folder: both uses read it back instead of re-scanning the games,
    and a lost executor never re-runs the pass.
    """
    snapshot = ranking_snapshot(inputs.rankings, system, cutoff_day)
    rows = regular_season_team_rows(inputs.games, cutoff_day)
    flagged = flag_top_opponents(rows, top_k_ranked(snapshot, top_k))
    summary = flagged.groupBy(*TEAM_SEASON).agg(
        *season_mean_aggs(), overall_rate_agg(), *venue_rate_aggs(), top_opponent_rate_agg()
    )
    return checkpointed(summary, "team_summary"), snapshot


# Names of the per-team-season tables the feature table is assembled from, in join order.
FEATURE_STAGES = ["team_summary", "tourney_teams", "adjusted_stats", "recent_form", "elo_rank", "seeds", "tourney_wins"]


def feature_stages(
    inputs: Inputs,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
    system: str = SNAPSHOT_SYSTEM,
    top_k: int = TOP_K,
    last_n: int = LAST_N,
) -> dict[str, DataFrame]:
    """The tables the feature table is assembled from, each keyed by (Season, TeamID).

    `team_summary` covers all teams (it also supplies the opponents' means); the differentials
    and recent form are computed for seeded teams only. Building them runs the summary pass
    (see `team_season_summary`); the rest stays lazy.
    """
    summary, snapshot = team_season_summary(inputs, cutoff_day, system, top_k)
    seeded = tourney_teams(inputs.seeds)

    # Second pass, over seeded teams' rows only: each game against the opponent's means.
    seeded_rows = regular_season_team_rows(inputs.games, cutoff_day).join(seeded, on=TEAM_SEASON, how="left_semi")
    adjusted = adjusted_statistics(seeded_rows, summary.select(*TEAM_SEASON, *SEASON_MEAN_COLUMNS))

    # Recent form needs the day order of five narrow columns only.
    recent_rows = regular_season_team_rows(inputs.games, cutoff_day, [*TEAM_SEASON, "DayNum", "OppID", "Win"])
    recent = win_pct_last_n(recent_rows.join(seeded, on=TEAM_SEASON, how="left_semi"), last_n)

    return {
        "team_summary": summary,
        "tourney_teams": seeded,
        "adjusted_stats": adjusted,
        "recent_form": recent,
        "elo_rank": snapshot,
        "seeds": seed_numbers(inputs.seeds),
        "tourney_wins": tourney_wins(inputs.tourney_results),
    }


def assemble_features(stages: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """Seeded teams' summaries with every other stage left-joined on (Season, TeamID), and names.

    Unrounded; a seeded team with no regular-season game has no summary and no row. All joins
    are between per-team-season tables.
    """
    table = stages["team_summary"].join(stages["tourney_teams"], on=TEAM_SEASON, how="left_semi")
    for name in FEATURE_STAGES[2:]:
        table = table.join(stages[name], on=TEAM_SEASON, how="left")
    table = table.withColumn("last10gameswinperc", F.coalesce(F.col("last10gameswinperc"), F.lit(0.0)))
    return attach_team_names(table, names)


def compile_features(stages: dict[str, DataFrame], names: DataFrame) -> DataFrame:
    """The 63-column feature table from its stage tables: assembled, rounded and projected."""
    return assemble_features(stages, names).select(feature_table_projection())


def season_features(
    inputs: Inputs,
    seasons: list[int] | None = None,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
    system: str = SNAPSHOT_SYSTEM,
    top_k: int = TOP_K,
    last_n: int = LAST_N,
) -> DataFrame:
    """The 63-column feature table for the chosen seasons (all seasons when None).

    Key (Season, TeamID); one row per team seeded that season that played at least one
    regular-season game.
    """
    inp = restrict_seasons(inputs, seasons)
    return compile_features(feature_stages(inp, cutoff_day, system, top_k, last_n), team_names(inp.teams))


def union_seasons(tables: list[DataFrame]) -> DataFrame:
    """Feature tables built for disjoint sets of seasons, concatenated by column name.

    Every statistic of the feature table is per season, so a table built season range by
    season range and concatenated equals the one built for all seasons at once; a new season
    can thus be added without recomputing the earlier ones.
    """
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def team_season_table(inputs: Inputs, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Season means, differentials and win rates of every team (seeded or not), unrounded."""
    summary, _ = team_season_summary(inputs, cutoff_day)
    rows = team_rows(filter_regular_season(inputs.games, cutoff_day))
    adjusted = adjusted_statistics_by_team(rows, summary.select(*TEAM_SEASON, *SEASON_MEAN_COLUMNS))
    recent = win_pct_last_n(
        regular_season_team_rows(inputs.games, cutoff_day, [*TEAM_SEASON, "DayNum", "OppID", "Win"])
    )
    return (
        summary.join(adjusted, on=TEAM_SEASON, how="left")
        .join(recent, on=TEAM_SEASON, how="left")
        .withColumn("last10gameswinperc", F.coalesce(F.col("last10gameswinperc"), F.lit(0.0)))
    )


def rounded_whole(table: DataFrame) -> DataFrame:
    """(Season, TeamID) and the score, box and count-differential means as whole numbers."""
    return table.select(*TEAM_SEASON, *[round_whole(c).alias(c) for c in ROUND_WHOLE_COLUMNS])


def rounded_3dp(table: DataFrame) -> DataFrame:
    """(Season, TeamID) and the shooting fractions, win rates and efficiency differentials to
    three decimals."""
    shooting = [c for c in ROUND_3DP_RATIO_COLUMNS if c not in ("OE_diff", "DE_diff")]
    return table.select(
        *TEAM_SEASON,
        *[round_3dp(c, pre_round=True).alias(c) for c in shooting],
        *[round_3dp(c).alias(c) for c in WIN_RATE_COLUMNS],
        round_3dp("OE_diff", pre_round=True).alias("OE_diff"),
        round_3dp("DE_diff", pre_round=True).alias("DE_diff"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_ROUND_WHOLE_EXPR = "CAST(round_even(round({c}, 6), 0) + 0.0 AS INTEGER)"
_ROUND_RATIO_EXPR = "round_even(round({c} * 1000.0::DOUBLE, 6), 0) / 1000.0::DOUBLE + 0.0::DOUBLE"
_ROUND_RATE_EXPR = "round_even({c} * 1000.0::DOUBLE, 0) / 1000.0::DOUBLE + 0.0::DOUBLE"

# All teams: season means, mean differentials and win rates, unrounded.
TEAM_SEASON_TABLE_SQL = f"""
SELECT a.*, {", ".join("d." + c for c in DIFFERENTIAL_COLUMNS)},
       {", ".join("w." + c for c in WIN_RATE_COLUMNS)}
FROM ({SEASON_AVERAGES_SQL}) a
LEFT JOIN (SELECT Season, TeamID, {", ".join(f"avg({c}) AS {c}" for c in DIFFERENTIAL_COLUMNS)}
           FROM ({OPPONENT_DIFFERENTIALS_SQL}) GROUP BY Season, TeamID) d USING (Season, TeamID)
LEFT JOIN ({WIN_PERCENTAGES_SQL}) w USING (Season, TeamID)
"""


def _rounded(c: str) -> str:
    if c in ROUND_WHOLE_COLUMNS:
        return _ROUND_WHOLE_EXPR.format(c=f"t.{c}") + f" AS {c}"
    if c in ROUND_3DP_RATIO_COLUMNS:
        return _ROUND_RATIO_EXPR.format(c=f"t.{c}") + f" AS {c}"
    if c in WIN_RATE_COLUMNS:
        return _ROUND_RATE_EXPR.format(c=f"t.{c}") + f" AS {c}"
    return f"t.{c}"


ROUND_WHOLE_SQL = f"""
SELECT t.Season, t.TeamID, {", ".join(_rounded(c) for c in ROUND_WHOLE_COLUMNS)}
FROM ({TEAM_SEASON_TABLE_SQL}) t
"""

ROUND_3DP_SQL = f"""
SELECT t.Season, t.TeamID, {", ".join(_rounded(c) for c in ROUND_3DP_RATIO_COLUMNS[:6] + WIN_RATE_COLUMNS + ["OE_diff", "DE_diff"])}
FROM ({TEAM_SEASON_TABLE_SQL}) t
"""


def _feature_select(c: str) -> str:
    if c == "TeamName":
        return "names.TeamName"
    if c == SEED_FEATURE:
        return f"s.{c}"
    if c == RANK_FEATURE:
        return f"r.{c}"
    if c == LABEL:
        return f"CAST(coalesce(tw.{c}, 0) AS INTEGER) AS {c}"
    return _rounded(c)


SEASON_FEATURES_SQL = f"""
WITH names AS (SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID),
s AS (SELECT Season, TeamID, min(CAST(regexp_extract(Seed, '([0-9]+)', 1) AS INTEGER)) AS {SEED_FEATURE}
      FROM seeds GROUP BY Season, TeamID),
r AS (SELECT Season, TeamID, {RANK_FEATURE} FROM ({RANKING_SNAPSHOT_SQL})),
tw AS (SELECT Season, WTeamID AS TeamID, count(*) AS {LABEL} FROM tourney_results GROUP BY Season, WTeamID)
SELECT {", ".join(_feature_select(c) for c in FEATURE_TABLE_COLUMNS)}
FROM ({TEAM_SEASON_TABLE_SQL}) t
JOIN s ON t.Season = s.Season AND t.TeamID = s.TeamID
LEFT JOIN r ON t.Season = r.Season AND t.TeamID = r.TeamID
LEFT JOIN tw ON t.Season = tw.Season AND t.TeamID = tw.TeamID
LEFT JOIN names ON t.TeamID = names.TeamID
"""
