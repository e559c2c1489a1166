"""Chances of whole tournaments, seen before their first game.

A tournament is a tree of games: a game's winner goes on to its next game. From the first games up, every team that could reach a game
gets its chance to reach it and to win it. A team's chance to win is its chance to reach the game, times the sum over all possible
opponents of their chance to be there and of its chance to beat them. All games whose opponents are known are worked out in one join,
so there are as many steps as the longest way to a title has games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tipoff.plans.matchups import chance, team_strengths, tourney_games
from tipoff.plans.model import HOLDOUT_SEASONS
from tipoff.schemas import TEAM_SEASON
from tipoff.session import checkpointed
from tipoff.sources.inputs import read_inputs

GAME = ["Season", "DayNum", "WTeamID"]


def _appearances(games: DataFrame) -> DataFrame:
    """(Season, DayNum, WTeamID, TeamID, won, first, next): each game's two teams, whether it is their first one, and their next one."""
    teams = F.array(F.struct(F.col("WTeamID").alias("TeamID"), F.lit(True).alias("won")), F.struct(F.col("LTeamID").alias("TeamID"), F.lit(False).alias("won")))
    sides = games.select(*GAME, F.inline(teams))
    course = Window.partitionBy(*TEAM_SEASON).orderBy("DayNum", "WTeamID", "won")
    coming = F.lead(F.struct("DayNum", "WTeamID", "won")).over(course)
    return sides.select("*", (F.row_number().over(course) == 1).alias("first"), coming.alias("next"))


def bracket_games(sides: DataFrame) -> DataFrame:
    """The games (Season, DayNum, WTeamID) that belong to a proper knock-out tournament.

    There, all teams but one lose once, after all their wins. Following winners to their next games leads from every game to a last
    one. Games with the same last one are a bracket of their own as long as its teams keep that rule, and a team that breaks it
    spoils every game that leads to a last one of its own. Each step doubles the distance looked ahead.
    """
    day = lambda won: F.when(F.col("won") == won, F.col("DayNum"))
    losses = F.count_if(~F.col("won"))
    teams = sides.groupBy(*TEAM_SEASON).agg(((losses <= 1) & F.coalesce(F.min(day(False)) > F.max(day(True)), F.lit(True))).alias("proper"))
    at = F.struct("DayNum", "WTeamID")
    onward = F.max(F.when(F.col("won"), F.struct("next.DayNum", "next.WTeamID")))
    games = sides.join(teams, TEAM_SEASON).groupBy("Season", at.alias("at")).agg(onward.alias("to"), F.min("proper").alias("proper"))
    games = checkpointed(games.withColumn("to", F.when(F.col("to.DayNum").isNull(), F.col("at")).otherwise(F.col("to"))), "games")
    while True:
        ahead = games.select("Season", F.col("at").alias("to"), F.col("to").alias("beyond"))
        games = checkpointed(games.join(ahead, ["Season", "to"]).select("Season", "at", F.col("beyond").alias("to"), "proper", (F.col("to") != F.col("beyond")).alias("moved")), "games")
        if games.where("moved").isEmpty():
            break
    proper = games.groupBy("Season", "to").agg(F.min("proper").alias("all_proper")).where("all_proper")
    return games.join(proper, ["Season", "to"]).select("Season", "at.DayNum", "at.WTeamID")


def tournament_chances(games: DataFrame, strengths: DataFrame) -> DataFrame:
    """(Season, DayNum, WTeamID, TeamID, p_win): each game with every team that could reach it.

    `games` has (Season, DayNum, WTeamID, LTeamID), `strengths` (Season, TeamID, strength). `p_win` is the chance that the team reaches
    the game and wins it; WTeamID, the real winner, only names the game. Games outside a proper knock-out tournament have no rows, and
    an empty table gives an empty one. A game compares all teams of one half with all of the other, which brackets keep to the size of a field.
    """
    sides = checkpointed(_appearances(games), "appearances")
    sides = checkpointed(sides.join(bracket_games(sides), GAME), "bracket")
    links = sides.where("won and next.DayNum is not null").select(*GAME, "next")
    newcomers = sides.where("first").join(strengths.select(*TEAM_SEASON, "strength"), TEAM_SEASON)
    waiting = checkpointed(newcomers.select(*GAME, F.col("won").alias("side"), "TeamID", "strength", F.lit(1.0).alias("reach")), "waiting")
    results = waiting.select(*GAME, "TeamID", F.col("reach").alias("p_win")).limit(0)
    while True:
        rivals = waiting.select(*GAME, (~F.col("side")).alias("side"), F.col("strength").alias("rival"), F.col("reach").alias("rival_reach"))
        beats = F.sum(F.col("rival_reach") * chance(F.col("strength"), F.col("rival")))
        played = waiting.join(rivals, [*GAME, "side"]).groupBy(*GAME, "TeamID", "strength", "reach").agg(beats.alias("beats"))
        played = checkpointed(played.select(*GAME, "TeamID", "strength", (F.col("reach") * F.col("beats")).alias("p_win")), "played")
        if played.isEmpty():
            return results
        results = results.union(played.select(*GAME, "TeamID", "p_win"))
        moved = played.join(links, GAME).select("Season", "next.DayNum", "next.WTeamID", F.col("next.won").alias("side"), "TeamID", "strength", F.col("p_win").alias("reach"))
        waiting = checkpointed(waiting.join(played.select(*GAME).distinct(), GAME, "left_anti").union(moved), "waiting")


def bracket_odds(spark: SparkSession, data_dir: str, seasons: int = HOLDOUT_SEASONS) -> DataFrame:
    """Each team's chance to win every game it could reach in the latest `seasons` tournaments, learned from the earlier ones."""
    inputs = read_inputs(spark, data_dir)
    strengths = checkpointed(team_strengths(inputs, seasons).where("held"), "strengths")
    games = tourney_games(inputs.tourney_results).join(strengths.select("Season").distinct(), "Season", "left_semi")
    return tournament_chances(games, strengths)
