"""Game, season-mean, ranking, win-rate and tournament jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tipoff import jobs
from tipoff.operators import averages, games, ratings, teams, tournament, win_rates

CASES = {
    "filter_regular_season": (jobs.filter_regular_season, games.FILTER_REGULAR_SEASON_SQL),
    "winner_perspective": (jobs.winner_perspective, games.WINNER_PERSPECTIVE_SQL),
    "loser_perspective": (jobs.loser_perspective, games.LOSER_PERSPECTIVE_SQL),
    "team_games": (jobs.team_games, games.TEAM_GAMES_SQL),
    "flip_venue": (jobs.flip_venue, games.FLIP_VENUE_SQL),
    "shooting_percentages": (jobs.shooting_percentages, games.SHOOTING_PERCENTAGES_SQL),
    "possessions_and_pace": (jobs.possessions_and_pace, games.POSSESSIONS_AND_PACE_SQL),
    "efficiency_metrics": (jobs.efficiency_metrics, games.EFFICIENCY_METRICS_SQL),
    "season_averages": (jobs.season_averages, averages.SEASON_AVERAGES_SQL),
    "join_opponent_averages": (jobs.join_opponent_averages, averages.JOIN_OPPONENT_AVERAGES_SQL),
    "opponent_differentials": (jobs.opponent_differentials, averages.OPPONENT_DIFFERENTIALS_SQL),
    "average_differentials": (jobs.average_differentials, averages.AVERAGE_DIFFERENTIALS_SQL),
    "latest_ranking_day": (jobs.latest_ranking_day, ratings.LATEST_RANKING_DAY_SQL),
    "ranking_snapshot": (jobs.ranking_snapshot, ratings.RANKING_SNAPSHOT_SQL),
    "top_k_ranked": (jobs.top_k_ranked, ratings.TOP_K_RANKED_SQL),
    "pre_tourney_ranks": (jobs.pre_tourney_ranks, ratings.PRE_TOURNEY_RANKS_SQL),
    "flag_top_opponents": (jobs.flag_top_opponents, win_rates.FLAG_TOP_OPPONENTS_SQL),
    "win_pct_overall": (jobs.win_pct_overall, win_rates.WIN_PCT_OVERALL_SQL),
    "win_pct_by_venue": (jobs.win_pct_by_venue, win_rates.WIN_PCT_BY_VENUE_SQL),
    "last_n_games": (jobs.last_n_games, win_rates.LAST_N_GAMES_SQL),
    "win_pct_last_n": (jobs.win_pct_last_n, win_rates.WIN_PCT_LAST_N_SQL),
    "win_pct_vs_top_k": (jobs.win_pct_vs_top_k, win_rates.WIN_PCT_VS_TOP_K_SQL),
    "win_percentages": (jobs.win_percentages, win_rates.WIN_PERCENTAGES_SQL),
    "attach_team_names": (jobs.attach_team_names, teams.ATTACH_TEAM_NAMES_SQL),
    "tourney_teams": (jobs.tourney_teams, tournament.TOURNEY_TEAMS_SQL),
    "parse_seed": (jobs.parse_seed, tournament.PARSE_SEED_SQL),
    "tourney_wins": (jobs.tourney_wins, tournament.TOURNEY_WINS_SQL),
    "season_counts": (jobs.season_counts, tournament.SEASON_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", ["season_averages", "average_differentials", "win_percentages", "ranking_snapshot"])
def test_matches_reference_sql_at_scale_001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)
