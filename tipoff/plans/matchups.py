"""Who wins a tournament game, forecast from what is known before the tournament.

Each team gets a strength: a weighted sum of its seed, its schedule-adjusted rating, its published rank and its win rate. The chance
that one team beats another is the logistic function of the difference of their strengths, so both teams' chances add up to 1 and
any pair of teams can be forecast, also one that never met. The weights come from a logistic regression on the games of earlier
tournaments; so do the means and scales that the inputs are filled and scaled with.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.games import regular_season_team_rows
from tipoff.operators.prep import column_means, impute_mean, standardize, standardize_stats
from tipoff.operators.ratings import ranking_snapshot
from tipoff.operators.strength import schedule_adjusted_ratings
from tipoff.operators.tournament import seed_numbers
from tipoff.operators.win_rates import overall_rate_agg
from tipoff.plans.model import HOLDOUT_SEASONS
from tipoff.schemas import RANK_FEATURE, SEED_FEATURE, TEAM_SEASON
from tipoff.session import checkpointed
from tipoff.sources.inputs import Inputs, read_inputs

#: What a team's strength is made of.
KNOWN_BEFORE = [SEED_FEATURE, "rating", RANK_FEATURE, "allgameswinperc"]
#: Strength of the penalty on the weights, for inputs scaled to a deviation of 1.
REG_PARAM = 0.01


def tourney_games(tourney_results: DataFrame) -> DataFrame:
    """(Season, DayNum, WTeamID, LTeamID): one row for each tournament game, however often it is stored."""
    return tourney_results.groupBy("Season", "DayNum", "WTeamID").agg(F.min("LTeamID").alias("LTeamID"))


def held_out_seasons(games: DataFrame, seasons: int = HOLDOUT_SEASONS) -> DataFrame:
    """(Season, held): every season with games, and whether it is one of the latest `seasons`.

    Fails when no season is left to learn from.
    """
    found = sorted(r.Season for r in games.select("Season").distinct().collect())
    if len(found) <= seasons:
        raise ValueError(f"no season is left to train on: {len(found)} have tournament games, {seasons} are held out")
    return games.sparkSession.createDataFrame([(s, s in found[-seasons:]) for s in found], "Season int, held boolean")


def known_before(inputs: Inputs, games: DataFrame) -> DataFrame:
    """(Season, TeamID) of every tournament team with the columns of `KNOWN_BEFORE`, null where nothing is known."""
    rows = regular_season_team_rows(inputs.games, columns=[*TEAM_SEASON, "OppID", "TeamScore", "OppScore"])
    wins = regular_season_team_rows(inputs.games, columns=[*TEAM_SEASON, "Win"]).groupBy(*TEAM_SEASON).agg(overall_rate_agg())
    table = games.select("Season", F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID")).distinct()
    for known in (seed_numbers(inputs.seeds), schedule_adjusted_ratings(rows).drop("games"), ranking_snapshot(inputs.rankings), wins):
        table = table.join(known.groupBy(*TEAM_SEASON).agg(*[F.min(c).alias(c) for c in known.columns if c not in TEAM_SEASON]), TEAM_SEASON, "left")
    return table


def team_strengths(inputs: Inputs, seasons: int = HOLDOUT_SEASONS, reg_param: float = REG_PARAM) -> DataFrame:
    """(Season, held, TeamID, strength) of every tournament team, learned from all but the latest `seasons` tournaments."""
    games = tourney_games(inputs.tourney_results)
    split = F.broadcast(held_out_seasons(games, seasons))
    table = checkpointed(known_before(inputs, games), "known-before").join(split, "Season")
    train = table.where("not held")
    means = column_means(train, KNOWN_BEFORE)
    filled = lambda df: impute_mean(df, KNOWN_BEFORE, means).na.fill(0.0, KNOWN_BEFORE)
    scaled = standardize(filled(table), KNOWN_BEFORE, standardize_stats(filled(train), KNOWN_BEFORE))

    side = lambda prefix: scaled.select("Season", F.col("TeamID").alias(f"{prefix}TeamID"), *[F.col(c).alias(f"{prefix}{c}") for c in KNOWN_BEFORE])
    gaps = [(F.col(f"W{c}") - F.col(f"L{c}")).alias(c) for c in KNOWN_BEFORE]
    won = games.join(split, "Season").where("not held").join(side("W"), ["Season", "WTeamID"]).join(side("L"), ["Season", "LTeamID"]).select(*gaps, F.lit(1.0).alias("label"))
    lost = won.select(*[(-F.col(c)).alias(c) for c in KNOWN_BEFORE], F.lit(0.0).alias("label"))
    learned = VectorAssembler(inputCols=KNOWN_BEFORE, outputCol="features").transform(won.union(lost))
    weights = LogisticRegression(regParam=reg_param, fitIntercept=False, standardization=False).fit(learned).coefficients
    return scaled.select("Season", "held", "TeamID", sum(F.col(c) * float(w) for c, w in zip(KNOWN_BEFORE, weights)).alias("strength"))


def chance(strength: Column, opponent: Column) -> Column:
    """The chance that a team of one strength beats a team of the other."""
    return 1 / (1 + F.exp(opponent - strength))


def matchup_forecast(spark: SparkSession, data_dir: str, seasons: int = HOLDOUT_SEASONS) -> DataFrame:
    """(Season, DayNum, TeamID, OppID, Win, p_win) of each game of the latest `seasons` tournaments.

    TeamID is the smaller id of the two, so that the row tells nothing about the winner. `p_win` is its forecast chance, Win is 1 if
    it won. A repeated game row is one game.
    """
    inputs = read_inputs(spark, data_dir)
    strengths = checkpointed(team_strengths(inputs, seasons), "strengths").where("held")
    rows = tourney_games(inputs.tourney_results).select(
        "Season", "DayNum", F.least("WTeamID", "LTeamID").alias("TeamID"), F.greatest("WTeamID", "LTeamID").alias("OppID"), (F.col("WTeamID") < F.col("LTeamID")).cast("int").alias("Win")
    )
    opponents = strengths.select("Season", F.col("TeamID").alias("OppID"), F.col("strength").alias("opponent"))
    return rows.join(strengths, TEAM_SEASON).join(opponents, ["Season", "OppID"]).select(
        "Season", "DayNum", "TeamID", "OppID", "Win", chance(F.col("strength"), F.col("opponent")).alias("p_win")
    )
