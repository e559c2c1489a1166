"""Feature-table, preparation, summary and stage jobs against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tipoff import jobs
from tipoff.plans import features

CASES = {
    "season_features": (jobs.season_features, features.SEASON_FEATURES_SQL),
    "compile_features": (jobs.compile_features, features.SEASON_FEATURES_SQL),
    "union_seasons": (jobs.union_seasons, features.SEASON_FEATURES_SQL),
    "round_whole": (jobs.round_whole_job, features.ROUND_WHOLE_SQL),
    "round_3dp": (jobs.round_3dp_job, features.ROUND_3DP_SQL),
    "keep_tourney_teams": (jobs.keep_tourney_teams, jobs.KEEP_TOURNEY_TEAMS_SQL),
    "preview": (jobs.preview, jobs.PREVIEW_SQL),
    "impute_mean": (jobs.impute_mean, jobs.IMPUTE_MEAN_SQL),
    "null_profile": (jobs.null_profile, jobs.NULL_PROFILE_SQL),
    "fill_zero": (jobs.fill_zero, jobs.FILLED_FEATURES_SQL),
    "standardize": (jobs.standardize, jobs.STANDARDIZED_FEATURES_SQL),
    "export_features": (jobs.export_features, features.SEASON_FEATURES_SQL),
    "feature_summary": (jobs.feature_summary, jobs.FEATURE_SUMMARY_SQL),
    "correlation_matrix": (jobs.correlation_matrix, jobs.CORRELATION_MATRIX_SQL),
    "prune_correlated": (jobs.prune_correlated, jobs.PRUNE_CORRELATED_SQL),
    "model_ready_features": (jobs.model_ready_features, jobs.MODEL_READY_FEATURES_SQL),
    "histogram": (jobs.histogram, jobs.HISTOGRAM_SQL),
    "seed_histogram": (jobs.seed_histogram, jobs.SEED_HISTOGRAM_SQL),
    "rank_histogram": (jobs.rank_histogram, jobs.RANK_HISTOGRAM_SQL),
    "standardized_diff_histogram": (jobs.standardized_diff_histogram, jobs.STANDARDIZED_DIFF_HISTOGRAM_SQL),
    "metric_histograms": (jobs.metric_histograms, jobs.METRIC_HISTOGRAMS_SQL),
    "box_stats": (jobs.box_stats, jobs.BOX_STATS_SQL),
    "points_diff_by_tourney_wins": (jobs.points_diff_by_tourney_wins, jobs.POINTS_DIFF_BY_TOURNEY_WINS_SQL),
    "joint_distribution": (jobs.joint_distribution, jobs.JOINT_DISTRIBUTION_SQL),
    "points_diff_vs_wins_joint": (jobs.points_diff_vs_wins_joint, jobs.POINTS_DIFF_VS_WINS_JOINT_SQL),
    "pair_distributions": (jobs.pair_distributions, jobs.PAIR_DISTRIBUTIONS_SQL),
    "input_null_profile": (jobs.input_null_profile, jobs.INPUT_NULL_PROFILE_SQL),
    "duplicate_rows_report": (jobs.duplicate_rows_report, jobs.DUPLICATE_ROWS_REPORT_SQL),
    "read_inputs": (jobs.read_inputs_job, jobs.READ_INPUTS_SQL),
    "save_stage": (jobs.save_stage_job, jobs.SAVE_STAGE_SQL),
    "load_stage": (jobs.load_stage_job, jobs.LOAD_STAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", ["season_features", "model_ready_features", "prune_correlated"])
def test_matches_reference_sql_at_scale_001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sql, sf001)
