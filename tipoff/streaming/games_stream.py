"""Team statistics maintained over games that arrive as a stream of appended files.

Rows may arrive in any order and in any batch sizes; post-season rows never count, whenever
they arrive. Each run processes what has arrived since the last run (the checkpoint folder
records it) and stops, so the job can be scheduled repeatedly or resumed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.averages import season_mean_aggs
from tipoff.operators.games import regular_season_team_rows
from tipoff.operators.win_rates import LAST_N, VENUES, last_n_games
from tipoff.schemas import GAMES, TEAM_SEASON, TOURNEY_CUTOFF_DAY
from tipoff.streaming.updates import BATCH_COLUMN, latest_rows, read_log, run_until_caught_up, source_pattern

AVERAGE_COLUMNS = ["TeamScore", "OppScore", "TeamOE", "TeamDE", "Pace"]


def game_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Games files appearing under `source`, read with the declared schema."""
    reader = spark.readStream.schema(GAMES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(spark, source))


def season_average_updates(games: DataFrame, cutoff_day: int = TOURNEY_CUTOFF_DAY) -> DataFrame:
    """Running per-team games count and scoring and efficiency means (a stateful aggregate)."""
    rows = regular_season_team_rows(games, cutoff_day, [*TEAM_SEASON, *AVERAGE_COLUMNS])
    return rows.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("games"), *season_mean_aggs(AVERAGE_COLUMNS)
    )


def streaming_season_averages(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
) -> DataFrame:
    """Catch up with `source` and return the current (Season, TeamID, games, means) table.

    `folder` holds the stream's checkpoint and its update log; re-running with the same folder
    resumes where the previous run stopped.
    """
    updates = season_average_updates(game_stream(spark, source, max_files_per_trigger), cutoff_day)
    run_until_caught_up(updates, f"{folder}/updates", f"{folder}/checkpoint")
    return latest_rows(spark, f"{folder}/updates", updates.schema, TEAM_SEASON, ["games", *AVERAGE_COLUMNS])


# What a batch, and any number of them together, tells of a team: games and wins overall and by venue, and its
# latest games, latest first.
WIN_RATE_SUMMARY = "Season int, TeamID bigint, " + ", ".join(
    f"{at}games bigint, {at}wins bigint" for at in ("", *(f"{v}_" for v in VENUES.values()))
) + ", recent array<struct<DayNum: int, OppID: bigint, Win: int>>"


def summarize_games(rows: DataFrame, n: int = LAST_N) -> DataFrame:
    """One WIN_RATE_SUMMARY row per team and season. At most n games of a team are collected."""
    win = F.col("Win").cast("bigint")
    counts = [F.count(F.lit(1)).alias("games"), F.sum(win).alias("wins")]
    for venue in VENUES.values():
        here = F.col("TeamLoc") == venue
        counts += [F.count_if(here).alias(f"{venue}_games"), F.coalesce(F.sum(F.when(here, win)), F.lit(0)).alias(f"{venue}_wins")]
    game = F.struct("DayNum", "OppID", F.col("Win").cast("int").alias("Win"))
    recent = last_n_games(rows, n).groupBy(*TEAM_SEASON).agg(F.sort_array(F.collect_list(game), False).alias("recent"))
    return rows.groupBy(*TEAM_SEASON).agg(*counts).join(recent, TEAM_SEASON)


def merge_summaries(summaries: DataFrame, n: int = LAST_N) -> DataFrame:
    """The summaries of several batches as those of all their games."""
    counts = [F.sum(c).alias(c) for c in summaries.columns if c.endswith(("games", "wins"))]
    recent = F.slice(F.sort_array(F.flatten(F.collect_list("recent")), False), 1, n).alias("recent")
    return summaries.groupBy(*TEAM_SEASON).agg(*counts, recent)


def rates_of(summaries: DataFrame) -> DataFrame:
    """(Season, TeamID, games, rates) of merged summaries; a rate without games is 0."""
    share = lambda at: F.coalesce(F.try_divide(F.col(f"{at}wins").cast("double"), F.col(f"{at}games")), F.lit(0.0))
    recent_wins = F.aggregate("recent", F.lit(0), lambda total, x: total + x["Win"])
    return summaries.select(
        *TEAM_SEASON,
        "games",
        share("").alias("allgameswinperc"),
        *(share(f"{venue}_").alias(name) for name, venue in VENUES.items()),
        (recent_wins / F.size("recent")).alias("last10gameswinperc"),
    )


def streaming_win_rates(
    spark: SparkSession,
    source: str,
    folder: str,
    max_files_per_trigger: int | None = None,
    n: int = LAST_N,
    cutoff_day: int = TOURNEY_CUTOFF_DAY,
) -> DataFrame:
    """Catch up with `source` and return the current win-rate table per team and season.

    Each batch is written as one summary row per team and season; reading merges them. A late game enters the last n
    when its day is later. There is no state besides the written batches, and a replayed batch replaces its own.
    """
    games = game_stream(spark, source, max_files_per_trigger)
    rows = regular_season_team_rows(games, cutoff_day, [*TEAM_SEASON, "DayNum", "OppID", "TeamLoc", "Win"])
    run_until_caught_up(rows, f"{folder}/updates", f"{folder}/checkpoint", "append", lambda batch: summarize_games(batch, n))
    schema = spark.createDataFrame([], WIN_RATE_SUMMARY).schema
    return rates_of(merge_summaries(read_log(spark, f"{folder}/updates", schema).drop(BATCH_COLUMN), n))
