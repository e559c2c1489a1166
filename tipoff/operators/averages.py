"""Season means per team, opponent lookups and opponent-adjusted differentials.

All means are null-skipping means of per-game values (so a season shooting rate is the mean of
game rates, not made over attempted for the season). They are hash aggregates on
(Season, TeamID) with map-side partial aggregation: a team that holds a large share of the
games still leaves one partial row per map task, so no reducer sees its raw rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.games import METRIC_INPUTS, TEAM_ROWS_WITH_METRICS_SQL, with_per_game_metrics
from tipoff.schemas import BOX, DIFFERENTIAL_COLUMNS, SEASON_MEAN_COLUMNS, TEAM_SEASON
from tipoff.session import ship_package

OPP_AVG_SUFFIX = "_OppAvg"
#: Team rows of a season for each chunk that its teams are dealt over.
CHUNK_ROWS = 1_000_000


def season_mean_aggs(columns: list[str] | None = None) -> list[Column]:
    """avg() of each per-game column, named as the column."""
    return [F.avg(c).alias(c) for c in (columns or SEASON_MEAN_COLUMNS)]


def season_averages(rows: DataFrame) -> DataFrame:
    """(Season, TeamID) and the 41 season means, from team rows with per-game metrics."""
    return rows.groupBy(*TEAM_SEASON).agg(*season_mean_aggs())


def pregame_averages(rows: DataFrame) -> DataFrame:
    """Each team row (Season, DayNum, TeamID, OppID, Win) with what the team's season looked like before that day.

    `games_before` counts the team's rows of earlier days, `allgameswinperc` is their share of wins, and the 41 season means are taken
    over them. Means without a value are null. Games of one day do not count for each other. All are running means over the team's season
    in day order, so rows that are already partitioned by (Season, TeamID) are not shuffled again.
    """
    earlier = Window.partitionBy(*TEAM_SEASON).orderBy("DayNum").rangeBetween(Window.unboundedPreceding, -1)
    means = {"allgameswinperc": "Win"} | {c: c for c in SEASON_MEAN_COLUMNS}
    return rows.select(
        "Season", "DayNum", "TeamID", "OppID", "Win", F.count(F.lit(1)).over(earlier).alias("games_before"), *[F.avg(c).over(earlier).alias(name) for name, c in means.items()]
    )


def opponent_averages(averages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Season means renamed for a lookup by opponent: key (Season, OppID), names suffixed."""
    cols = columns or SEASON_MEAN_COLUMNS
    return averages.select(
        F.col("Season"),
        F.col("TeamID").alias("OppID"),
        *[F.col(c).alias(c + OPP_AVG_SUFFIX) for c in cols],
    )


def join_opponent_averages(
    rows: DataFrame, averages: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Every team row with its opponent's season means for that season.

    Inner join on (Season, OppID). Every opponent has a means row because it played the game,
    so no row is lost. The means table has one row per team-season; adaptive execution
    broadcasts it while it is small and otherwise shuffles both sides on the key, splitting a
    skewed opponent partition if one appears.
    """
    return rows.join(opponent_averages(averages, columns), on=["Season", "OppID"], how="inner")


# Opponent means each differential needs; the planner prunes the rest from the join.
DIFFERENTIAL_OPP_INPUTS = ["TeamScore", "OppScore", "TeamOE", "TeamDE"] + [f"Opp{x}" for x in BOX]


def differential_columns() -> dict[str, Column]:
    """The 17 per-game differentials against the opponent's season means.

    A team's output is compared with what the opponent usually concedes: points scored against
    the opponent's mean points allowed, each box count against the opponent's mean allowed
    count, offensive efficiency against the opponent's defensive efficiency. Two of them are
    signed so that positive is good defence. Any null operand gives null.
    """

    def o(c: str) -> Column:
        return F.col(c + OPP_AVG_SUFFIX)

    out: dict[str, Column] = {
        "PointsScoredDiff": F.col("TeamScore").cast("double") - o("OppScore"),
        "PointsAllowedDiff": o("TeamScore") - F.col("OppScore").cast("double"),
    }
    for x in BOX:
        out[f"{x}Diff"] = F.col(f"Team{x}").cast("double") - o(f"Opp{x}")
    out["OE_diff"] = F.col("TeamOE") - o("TeamDE")
    out["DE_diff"] = o("TeamOE") - F.col("TeamDE")
    return out


def opponent_differentials(rows_with_opp: DataFrame) -> DataFrame:
    """Team rows that carry opponent means, plus the 17 differentials."""
    return rows_with_opp.withColumns(differential_columns())


def average_differentials(diffs: DataFrame) -> DataFrame:
    """(Season, TeamID) and the null-skipping mean of each of the 17 differentials."""
    return diffs.groupBy(*TEAM_SEASON).agg(*[F.avg(c).alias(c) for c in DIFFERENTIAL_COLUMNS])


def adjusted_statistics(rows: DataFrame, averages: DataFrame) -> DataFrame:
    """average_differentials of the given team rows against all teams' season means.

    `rows` may be any subset of team rows (for example only those of seeded teams); the
    opponents' means must come from all teams.
    """
    return average_differentials(
        opponent_differentials(join_opponent_averages(rows, averages, DIFFERENTIAL_OPP_INPUTS))
    )


def _met(rows: pa.Table, averages: pa.Table) -> pa.Table:
    """A chunk's team rows with their opponents' means."""
    return rows.join(averages.drop_columns(["Season", "chunk"]), "OppID", join_type="inner", use_threads=False).drop_columns(["chunk"])


def adjusted_statistics_by_team(rows: DataFrame, averages: DataFrame) -> DataFrame:
    """As `adjusted_statistics`, for the rows of very many teams (with the stored counts; metrics are worked out here).

    Rows are dealt by team and the means, which are far fewer, go to every chunk of their season. So a team's differentials are
    summed up where they arise, and only one row of sums a team is shuffled after that, not one for each of its games.
    """
    spark = rows.sparkSession
    ship_package(spark)
    metrics = ["TeamOE", "TeamDE"]
    counts = {"TeamScore", "OppScore", *[f"Team{x}" for x in BOX], *[c for m in metrics for c in METRIC_INPUTS[m]]}
    rows = rows.where("Season is not null").select(*TEAM_SEASON, "OppID", *sorted(counts))
    largest = rows.groupBy("Season").count().agg(F.max("count")).first()[0] or 0
    chunks = 1 + largest // CHUNK_ROWS
    dealt = rows.withColumn("chunk", F.pmod(F.hash("TeamID"), F.lit(chunks)))
    means = opponent_averages(averages, DIFFERENTIAL_OPP_INPUTS).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    fields = [f for f in [*rows.schema, *means.schema] if f.name != "chunk"]
    schema = ", ".join(dict.fromkeys(f"`{f.name}` {f.dataType.simpleString()}" for f in fields))
    met = dealt.groupBy("Season", "chunk").cogroup(means.groupBy("Season", "chunk")).applyInArrow(_met, schema)
    return average_differentials(opponent_differentials(with_per_game_metrics(met, metrics=metrics)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NAMES_CTE = "SELECT TeamID, max(TeamName) AS TeamName FROM teams GROUP BY TeamID"
_MEANS = ", ".join(f"avg({c}) AS {c}" for c in SEASON_MEAN_COLUMNS)

SEASON_AVERAGES_SQL = f"""
WITH tr AS ({TEAM_ROWS_WITH_METRICS_SQL}), names AS ({_NAMES_CTE}),
a AS (SELECT Season, TeamID, {_MEANS} FROM tr GROUP BY Season, TeamID)
SELECT a.Season, a.TeamID, names.TeamName, {", ".join("a." + c for c in SEASON_MEAN_COLUMNS)}
FROM a LEFT JOIN names USING (TeamID)
"""

_OPP_SELECT = ", ".join(f"o.{c} AS {c}_OppAvg" for c in SEASON_MEAN_COLUMNS)

JOIN_OPPONENT_AVERAGES_SQL = f"""
WITH tr AS ({TEAM_ROWS_WITH_METRICS_SQL}),
a AS (SELECT Season, TeamID, {_MEANS} FROM tr GROUP BY Season, TeamID)
SELECT tr.Season, tr.DayNum, tr.TeamID, tr.OppID, tr.Win, {_OPP_SELECT}
FROM tr JOIN a o ON tr.Season = o.Season AND tr.OppID = o.TeamID
"""

_DIFF_EXPRS = ", ".join(
    ["tr.TeamScore - o.OppScore AS PointsScoredDiff", "o.TeamScore - tr.OppScore AS PointsAllowedDiff"]
    + [f"tr.Team{x} - o.Opp{x} AS {x}Diff" for x in BOX]
    + ["tr.TeamOE - o.TeamDE AS OE_diff", "o.TeamOE - tr.TeamDE AS DE_diff"]
)

OPPONENT_DIFFERENTIALS_SQL = f"""
WITH tr AS ({TEAM_ROWS_WITH_METRICS_SQL}),
a AS (SELECT Season, TeamID, {_MEANS} FROM tr GROUP BY Season, TeamID)
SELECT tr.Season, tr.DayNum, tr.TeamID, tr.OppID, tr.Win, {_DIFF_EXPRS}
FROM tr JOIN a o ON tr.Season = o.Season AND tr.OppID = o.TeamID
"""

AVERAGE_DIFFERENTIALS_SQL = f"""
WITH d AS ({OPPONENT_DIFFERENTIALS_SQL}), names AS ({_NAMES_CTE}),
m AS (SELECT Season, TeamID, {", ".join(f"avg({c}) AS {c}" for c in DIFFERENTIAL_COLUMNS)}
      FROM d GROUP BY Season, TeamID)
SELECT m.Season, m.TeamID, names.TeamName, {", ".join("m." + c for c in DIFFERENTIAL_COLUMNS)}
FROM m LEFT JOIN names USING (TeamID)
"""

PREGAME_AVERAGES_SQL = f"""
SELECT Season, DayNum, TeamID, OppID, Win, count(*) OVER earlier AS games_before, avg(Win) OVER earlier AS allgameswinperc,
       {", ".join(f"avg({c}) OVER earlier AS {c}" for c in SEASON_MEAN_COLUMNS)}
FROM ({TEAM_ROWS_WITH_METRICS_SQL})
WINDOW earlier AS (PARTITION BY Season, TeamID ORDER BY DayNum RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
