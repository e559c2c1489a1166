"""Schedule-adjusted ratings against a dense least-squares solution of each season."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.shuffles import shuffled
from tipoff import jobs
from tipoff.operators import strength
from tipoff.operators.games import team_rows
from tipoff.operators.strength import schedule_adjusted_ratings

GAME = "Season int, DayNum int, WTeamID long, WScore int, LTeamID long, LScore int"
ROW = ["Season", "TeamID", "OppID", "TeamScore", "OppScore"]


def dense_ratings(games: pd.DataFrame) -> dict[tuple[int, int], float]:
    out = {}
    for season, part in games.groupby("Season"):
        ids = sorted({*part.WTeamID, *part.LTeamID})
        place = {t: i for i, t in enumerate(ids)}
        left = np.zeros((len(part), len(ids)))
        winner, loser = part.WTeamID.map(place).to_numpy(), part.LTeamID.map(place).to_numpy()
        np.add.at(left, (np.arange(len(part)), winner), 1)
        np.add.at(left, (np.arange(len(part)), loser), -1)
        rating = np.linalg.lstsq(left, (part.WScore - part.LScore).to_numpy(float), rcond=None)[0]
        reach = np.linalg.matrix_power((left.T @ left != 0).astype(float) / len(ids) + np.eye(len(ids)), len(ids)) > 0
        out |= {(season, t): rating[i] - rating[reach[i]].mean() for t, i in place.items()}
    return out


def ratings_of(df) -> dict[tuple[int, int], float]:
    rows = df.collect()
    assert len({(r.Season, r.TeamID) for r in rows}) == len(rows)
    return {(r.Season, r.TeamID): r.rating for r in rows}


def test_examples(spark):
    games = [(2000, 1, 1, 70, 2, 60), (2000, 2, 2, 88, 3, 50), (2000, 3, 3, 66, 1, 64)]
    games += [(2001, 1, 1, 70, 2, 60), (2001, 1, 8, 60, 9, 58), (2001, 5, 9, 60, 8, 50), (2001, 5, 9, 60, 8, 50)]  # two groups, one game repeated
    games += [(2002, 1, 30 + i, 60 + i % 4, 31 + i, 50) for i in range(12)]  # a chain: its ends are 12 games apart
    table = spark.createDataFrame(games, GAME)
    rated = schedule_adjusted_ratings(team_rows(table, ROW))
    got = ratings_of(rated)
    assert [got[2000, t] for t in (1, 2, 3)] == pytest.approx([8 / 3, 28 / 3, -12], abs=1e-9)
    assert [got[2001, t] for t in (1, 2, 8, 9)] == pytest.approx([5, -5, -3, 3], abs=1e-9)
    assert got == pytest.approx(dense_ratings(table.toPandas()), abs=1e-7)
    assert {r.TeamID: r.games for r in rated.where("Season = 2001").collect()} == {1: 1, 2: 1, 8: 3, 9: 3}
    assert schedule_adjusted_ratings(team_rows(table.where("false"), ROW)).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_equals_dense_solution(spark, request, folder):
    folder = request.getfixturevalue(folder)
    games = pd.read_parquet(f"{folder}/games.parquet").query("DayNum < 134")
    assert ratings_of(jobs.schedule_adjusted_ratings(spark, folder)) == pytest.approx(dense_ratings(games), abs=1e-7)


def test_steps_shuffle_teams_not_pairings(spark, monkeypatch):
    """In a league where each of 12 teams meets all others, a step moves 12 rows, or each team once to both chunks, not 132 pairings."""
    games = spark.createDataFrame([(2000, 1, a, 60 + a * b % 7, b, 50) for a in range(12) for b in range(a)], GAME)
    rows, moved, store = team_rows(games, ROW), [], strength.checkpointed
    monkeypatch.setattr(strength, "checkpointed", lambda df, name: moved.append(shuffled(df)[0]) or store(df, name))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        whole = ratings_of(schedule_adjusted_ratings(rows))
        assert max(moved) == 12
        monkeypatch.setattr(strength, "CHUNK_ROWS", 100)
        assert ratings_of(schedule_adjusted_ratings(rows)) == pytest.approx(whole, abs=1e-9)
        assert max(moved) == 24
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert whole == pytest.approx(dense_ratings(games.toPandas()), abs=1e-7)
