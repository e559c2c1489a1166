"""Runs of wins and ranks before each game: made-up examples and reference SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tests.shuffles import shuffled
from tipoff import jobs
from tipoff.operators import timeline


def test_streaks(spark):
    rows = [(1, d, 7, 9, w) for d, w in enumerate([1, 1, 0, 1, 1, 0, 1], 1)] + [(1, 3, 8, 9, 0)] + [(2, 5, 7, o, w) for o, w in ((1, 1), (2, 0), (3, 1), (4, 1))]
    df = spark.createDataFrame(rows, "Season int, DayNum int, TeamID long, OppID long, Win int")
    assert sorted(map(tuple, timeline.longest_win_streak(df).collect())) == [(1, 7, 2, 1, 2, 1), (1, 8, 0, None, None, 0), (2, 7, 2, 5, 5, 2)]


def test_ranks(spark):
    lists = [(1, 9, "AAA", 7, 5), (1, 9, "AAA", 7, 5), (1, 30, "AAA", 7, 2), (1, 23, "AAA", 8, None), (1, 40, "BBB", 8, 1)]
    rankings = spark.createDataFrame(lists, "Season int, RankingDayNum int, SystemName string, TeamID long, OrdinalRank int")
    games = spark.createDataFrame([(1, 30, 7, 8), (1, 30, 7, 8), (1, 9, 7, 8), (1, 31, 6, 7)], "Season int, DayNum int, WTeamID long, LTeamID long")
    got = sorted(map(tuple, timeline.rank_before_game(games, rankings).collect()), key=repr)
    assert got == [(1, 30, 7, 8, "AAA", 5, 9, None, 23)] * 2 + [(1, 31, 6, 7, "AAA", None, None, 2, 30)]


def test_ranks_of_games_are_not_shuffled(spark):
    rankings = spark.range(2 * 20).selectExpr("1 Season", "3 RankingDayNum", "'S' || id % 20 SystemName", "id div 20 TeamID", "int(id) OrdinalRank")
    games = spark.range(100).selectExpr("1 Season", "int(id) + 4 DayNum", "0L WTeamID", "1L LTeamID")
    ranked = timeline.rank_before_game(games, rankings)
    assert shuffled(ranked)[0] <= 2 * 40 + 2 * 100 and ranked.count() == 2000


@pytest.mark.parametrize(
    "job, sql",
    [(jobs.longest_win_streak, timeline.LONGEST_WIN_STREAK_SQL), (jobs.rank_before_game, timeline.RANK_BEFORE_GAME_SQL)],
    ids=["longest_win_streak", "rank_before_game"],
)
def test_matches_reference_sql(spark, odd, sf0001, job, sql):
    for folder in (odd, sf0001):
        assert_same(job(spark, folder), sql, folder)
