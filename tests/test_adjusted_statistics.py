"""Opponent-adjusted statistics of all teams at once."""

from __future__ import annotations

import pytest

from tests.shuffles import shuffled
from tipoff.operators import averages, games


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40])
def test_one_row_of_sums_for_each_team(spark, odd, monkeypatch, chunk_rows):
    """Dealt by team, rows give the same differentials, and sums are shuffled once a team, not once a game."""
    monkeypatch.setattr(averages, "CHUNK_ROWS", chunk_rows)
    rows = games.team_rows(games.filter_regular_season(spark.read.parquet(f"{odd}/games.parquet")))
    full = games.with_per_game_metrics(rows)
    means = averages.season_averages(full).localCheckpoint()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined, dealt = averages.adjusted_statistics(full, means), averages.adjusted_statistics_by_team(rows, means)
        assert dealt.columns == joined.columns
        want = {(r.Season, r.TeamID): tuple(r)[2:] for r in joined.collect()}
        got = {(r.Season, r.TeamID): tuple(r)[2:] for r in dealt.collect()}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
        if chunk_rows > 40:
            assert shuffled(dealt)[0] == rows.count() + 2 * means.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
