"""Forecasts of tournament games: what they may depend on, and how good they are."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_small_inputs import copy_tables
from tipoff.plans.matchups import matchup_forecast


def forecast(spark, folder: str) -> dict[tuple, float]:
    rows = matchup_forecast(spark, folder).collect()
    games = {(r.Season, r.DayNum, r.TeamID, r.OppID): r for r in rows}
    assert len(games) == len(rows) and all(r.TeamID < r.OppID and 0 <= r.p_win <= 1 for r in rows)
    return games


def test_results_of_held_out_tournaments_change_nothing(spark, sf0001, tmp_path):
    before = forecast(spark, sf0001)
    late = F.col("Season") >= min(k[0] for k in before)
    swap = lambda df: df.withColumns({"WTeamID": F.when(late, F.col("LTeamID")).otherwise(F.col("WTeamID")), "LTeamID": F.when(late, F.col("WTeamID")).otherwise(F.col("LTeamID"))})
    after = forecast(spark, copy_tables(spark, sf0001, tmp_path / "in", tourney_results=swap))
    assert before.keys() == after.keys()
    for game, row in before.items():
        assert after[game].Win == 1 - row.Win
        assert after[game].p_win == pytest.approx(row.p_win, abs=1e-9)


def test_better_than_a_coin(spark, sf001):
    games = forecast(spark, sf001).values()
    assert len({r.Season for r in games}) == 4
    assert sum((r.p_win - r.Win) ** 2 for r in games) / len(games) < 0.25


def test_no_season_to_learn_from(spark, sf0001, tmp_path):
    folder = copy_tables(spark, sf0001, tmp_path / "in", tourney_results=lambda df: df.where("Season >= 2024"))
    with pytest.raises(ValueError, match="no season is left to train on"):
        matchup_forecast(spark, folder)
