"""Runnable jobs: each takes a Spark session and the folder holding the five input tables and
returns a DataFrame.

Every job reads whole tables; the returned DataFrame is lazy unless the job has to write
tables (batch preparation, stages, exports, streams), in which case it reads what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import agreement, drift
from tipoff.operators import averages as avg_ops
from tipoff.operators import games as game_ops
from tipoff.operators import prep, ratings, strength, summaries, teams, timeline, tournament, win_rates
from tipoff.plans.features import compile_features as assemble_and_project
from tipoff.plans.features import feature_stages, rounded_3dp, rounded_whole, team_season_table
from tipoff.plans.features import union_seasons as concat_seasons
from tipoff.plans.features import season_features as build_season_features
from tipoff.plans.model_ready import ModelReadyRun
from tipoff.plans.model_ready import model_ready_features as run_model_ready
from tipoff.schemas import (
    DIFFERENTIAL_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    FEATURES,
    LABEL,
    MEAN_IMPUTED,
    RANK_FEATURE,
    SEASON_MEAN_COLUMNS,
    SEED_FEATURE,
    SHOOTING_PCT,
    TOURNEY_CUTOFF_DAY,
    WIN_RATE_COLUMNS,
)
from tipoff.session import checkpointed, new_run_folder
from tipoff.sources.inputs import Inputs, input_row_counts, read_inputs
from tipoff.sources.stages import export_square_matrix, load_stage, read_table_back, save_stage, write_table
from tipoff.operators.averages import AVERAGE_DIFFERENTIALS_SQL, OPPONENT_DIFFERENTIALS_SQL, SEASON_AVERAGES_SQL
from tipoff.operators.games import TEAM_ROWS_WITH_METRICS_SQL
from tipoff.operators.ratings import RANKING_SNAPSHOT_SQL
from tipoff.operators.tournament import TOURNEY_TEAMS_SQL
from tipoff.operators.ratings import PRE_TOURNEY_RANKS_SQL
from tipoff.operators.win_rates import WIN_PCT_BY_VENUE_SQL, WIN_PCT_LAST_N_SQL, WIN_PCT_OVERALL_SQL, WIN_PERCENTAGES_SQL
from tipoff.plans.features import SEASON_FEATURES_SQL
from tipoff.schemas import INPUT_SCHEMAS
from tipoff.schemas import TEAM_SEASON as K

GAME_SIDE = ["Season", "DayNum", "TeamID", "OppID", "Win"]
# Team-row columns the win rates are computed from.
RATE_ROW = [*GAME_SIDE, "TeamLoc"]


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return read_inputs(spark, data_dir)


def _names(inp: Inputs) -> DataFrame:
    return teams.team_names(inp.teams)


def _rows(inp: Inputs, columns: list[str] | None = None) -> DataFrame:
    return game_ops.regular_season_team_rows(inp.games, columns=columns)


def _top_flagged_rows(inp: Inputs) -> DataFrame:
    snapshot = ratings.ranking_snapshot(inp.rankings)
    return ratings.flag_top_opponents(_rows(inp, RATE_ROW), ratings.top_k_ranked(snapshot))


def _all_win_rates(inp: Inputs) -> DataFrame:
    return win_rates.win_rates(_top_flagged_rows(inp))


def _season_averages(inp: Inputs) -> DataFrame:
    return avg_ops.season_averages(_rows(inp))


def _adjusted_all_teams(inp: Inputs) -> DataFrame:
    rows = _rows(inp)
    return avg_ops.adjusted_statistics(rows, avg_ops.season_averages(rows))


def _features(inp: Inputs) -> DataFrame:
    return build_season_features(inp)


def _stored_features(inp: Inputs) -> DataFrame:
    """The feature table checkpointed once, for jobs that fit statistics on it in several passes."""
    return checkpointed(_features(inp), "features")


# ---------------------------------------------------------------------------------------------
# Inputs and names


def read_inputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table, after binding by name and casting to declared types."""
    return input_row_counts(_inputs(spark, data_dir))


def attach_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team id used in any input, with its display name (null when unknown)."""
    i = _inputs(spark, data_dir)
    return teams.names_of_teams_in_use(i.games, i.teams, i.rankings, i.tourney_results, i.seeds)


def input_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and nulls of every column of the five inputs."""
    return null_profile_of_inputs(_inputs(spark, data_dir))


def null_profile_of_inputs(i: Inputs) -> DataFrame:
    """(table_name, column_name, row_count, null_count) for every column of the five inputs."""
    parts = [summaries.null_profile_of_table(df, name) for name, df in i.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per input table."""
    i = _inputs(spark, data_dir)
    parts = [summaries.duplicate_rows_of_table(df, name) for name, df in i.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Games and per-game metrics


def filter_regular_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games as stored, with both team names."""
    i = _inputs(spark, data_dir)
    return game_ops.regular_season_with_names(i.games, _names(i))


def winner_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games from the winner's side."""
    i = _inputs(spark, data_dir)
    return game_ops.winner_perspective(game_ops.filter_regular_season(i.games))


def loser_perspective(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season games from the loser's side, venue flipped."""
    i = _inputs(spark, data_dir)
    return game_ops.loser_perspective(game_ops.filter_regular_season(i.games))


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two named team rows per regular-season game."""
    i = _inputs(spark, data_dir)
    return game_ops.team_games(i.games, _names(i))


def flip_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored winner venue code and the loser's code for it."""
    from tipoff.functions.scalar import flip_venue as flip

    i = _inputs(spark, data_dir)
    return i.games.select("WLoc").distinct().select("WLoc", flip("WLoc").alias("LossLoc"))


def shooting_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game shooting fractions of both sides."""
    return _rows(_inputs(spark, data_dir), [*GAME_SIDE, *SHOOTING_PCT])


def possessions_and_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game possession estimates and pace."""
    return _rows(_inputs(spark, data_dir), [*GAME_SIDE, "TeamPoss", "OppPoss", "Pace"])


def efficiency_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-game efficiencies, effective field-goal rate and turnover rate."""
    return _rows(_inputs(spark, data_dir), [*GAME_SIDE, "TeamOE", "TeamDE", "Team_eFGPct", "TeamTORate"])


# ---------------------------------------------------------------------------------------------
# Season means and opponent adjustment


def season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 41 season means of every team, with its name."""
    i = _inputs(spark, data_dir)
    out = teams.attach_team_names(_season_averages(i), _names(i))
    return out.select(*K, "TeamName", *SEASON_MEAN_COLUMNS)


def join_opponent_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every team row with its opponent's 41 season means."""
    i = _inputs(spark, data_dir)
    rows = _rows(i)
    joined = avg_ops.join_opponent_averages(_rows(i, GAME_SIDE), avg_ops.season_averages(rows))
    return joined.select(*GAME_SIDE, *[c + avg_ops.OPP_AVG_SUFFIX for c in SEASON_MEAN_COLUMNS])


def opponent_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 17 per-game differentials against the opponent's season means."""
    i = _inputs(spark, data_dir)
    rows = _rows(i)
    joined = avg_ops.join_opponent_averages(rows, avg_ops.season_averages(rows), avg_ops.DIFFERENTIAL_OPP_INPUTS)
    return avg_ops.opponent_differentials(joined).select(*GAME_SIDE, *DIFFERENTIAL_COLUMNS)


def average_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season means of the 17 differentials of every team, with its name."""
    i = _inputs(spark, data_dir)
    out = teams.attach_team_names(_adjusted_all_teams(i), _names(i))
    return out.select(*K, "TeamName", *DIFFERENTIAL_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Rankings


def latest_ranking_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the last ranking day before the tournament, over all systems."""
    return ratings.latest_ranking_day(_inputs(spark, data_dir).rankings)


def ranking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, each team's SEL rank on that day, with its name."""
    i = _inputs(spark, data_dir)
    snap = ratings.ranking_snapshot(i.rankings)
    return teams.attach_team_names(snap, _names(i)).select(*K, RANK_FEATURE, "TeamName")


def top_k_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the 100 best-ranked teams of the SEL snapshot."""
    i = _inputs(spark, data_dir)
    return ratings.top_k_ranked(ratings.ranking_snapshot(i.rankings))


def flag_top_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team rows marked when the opponent is in the season's SEL top 100."""
    return _top_flagged_rows(_inputs(spark, data_dir)).select(*GAME_SIDE, "OppTop100")


def pre_tourney_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and system, each team's rank on the system's last list before the tournament."""
    return ratings.pre_tourney_ranks(_inputs(spark, data_dir).rankings)


def seed_vs_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how the seeded teams' seeds and pre-tournament ranks agree."""
    i = _inputs(spark, data_dir)
    return agreement.seed_rank_correlation(i.seeds, ratings.ranking_snapshot(i.rankings))


def ranking_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rating system, how often the team it ranked better won the tournament game."""
    i = _inputs(spark, data_dir)
    return agreement.ranking_accuracy(ratings.pre_tourney_ranks(i.rankings), i.tourney_results)


# ---------------------------------------------------------------------------------------------
# Win rates


def win_pct_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, the share of regular-season games won."""
    return _rows(_inputs(spark, data_dir), [*K, "Win"]).groupBy(*K).agg(win_rates.overall_rate_agg())


def win_pct_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, the share of home, away and neutral games won."""
    return _rows(_inputs(spark, data_dir), [*K, "TeamLoc", "Win"]).groupBy(*K).agg(*win_rates.venue_rate_aggs())


def last_n_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, its last ten regular-season games."""
    return win_rates.last_n_games(_rows(_inputs(spark, data_dir), GAME_SIDE))


def win_pct_last_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, the share of its last ten games won."""
    return win_rates.win_pct_last_n(_rows(_inputs(spark, data_dir), GAME_SIDE))


def win_pct_vs_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, the share of games won against the SEL top 100."""
    return _top_flagged_rows(_inputs(spark, data_dir)).groupBy(*K).agg(win_rates.top_opponent_rate_agg())


def win_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six win rates of every team, with its name."""
    i = _inputs(spark, data_dir)
    out = teams.attach_team_names(_all_win_rates(i), _names(i))
    return out.select(*K, "TeamName", *WIN_RATE_COLUMNS)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, a rating in points from winning margins and the strength of all opponents."""
    i = _inputs(spark, data_dir)
    rated = strength.schedule_adjusted_ratings(_rows(i, ["Season", "TeamID", "OppID", "TeamScore", "OppScore"]))
    return teams.attach_team_names(rated, _names(i)).select(*K, "TeamName", "games", "rating")


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, its longest run of regular-season wins and the run it takes into the tournament."""
    i = _inputs(spark, data_dir)
    streaks = timeline.longest_win_streak(_rows(i, GAME_SIDE))
    return teams.attach_team_names(streaks, _names(i)).select(*K, "TeamName", "longest_streak", "first_day", "last_day", "final_streak")


def pregame_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regular-season team row with the team's win rate and averages up to the day before, so nothing is known too early.

    Rows go to their team's partition as stored counts; the per-game metrics are worked out there.
    """
    games = game_ops.filter_regular_season(_inputs(spark, data_dir).games)
    return avg_ops.pregame_averages(game_ops.with_per_game_metrics(game_ops.team_rows(games).repartition(*K)))


def rank_before_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game with both teams' latest rank published before it, per rating system."""
    i = _inputs(spark, data_dir)
    return timeline.rank_before_game(i.games, i.rankings)


# ---------------------------------------------------------------------------------------------
# Tournament


def tourney_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, the distinct seeded teams with their names."""
    i = _inputs(spark, data_dir)
    return teams.attach_team_names(tournament.tourney_teams(i.seeds), _names(i)).select(*K, "TeamName")


def parse_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seeds row with its numeric seed and the team name."""
    i = _inputs(spark, data_dir)
    out = teams.attach_team_names(tournament.parse_seed(i.seeds), _names(i))
    return out.select(*K, "Seed", SEED_FEATURE, "TeamName")


def tourney_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team, tournament games won."""
    return tournament.tourney_wins(_inputs(spark, data_dir).tourney_results)


def keep_tourney_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season means of the teams seeded that season."""
    i = _inputs(spark, data_dir)
    kept = tournament.keep_tourney_teams(_season_averages(i), i.seeds)
    return teams.attach_team_names(kept, _names(i)).select(*K, "TeamName", *SEASON_MEAN_COLUMNS)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, seeded teams and regular-season games."""
    i = _inputs(spark, data_dir)
    return tournament.season_counts(i.games, i.seeds)


# ---------------------------------------------------------------------------------------------
# Feature table and rounding


def season_features(spark: SparkSession, data_dir: str, seasons: list[int] | None = None, fmt: str = "parquet") -> DataFrame:
    """The 63-column feature table of the chosen seasons (all when None): one row per seeded team and season.

    `fmt` is the inputs' format, parquet or csv.
    """
    return build_season_features(read_inputs(spark, data_dir, fmt=fmt), seasons)


def compile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table assembled from stage tables stored per season and read back.

    Each stage (team summaries, seeded teams, differentials, recent form, ranks, seeds,
    tournament wins) is written below a new run folder partitioned by Season, so one season
    can be recomputed and replaced on its own; the assembly reads the stored stages.
    """
    i = _inputs(spark, data_dir)
    folder = new_run_folder(spark, "compile_features")
    stored = {}
    for name, stage in feature_stages(i).items():
        save_stage(stage, f"{folder}/{name}")
        stored[name] = load_stage(spark, f"{folder}/{name}", stage.schema)
    return assemble_and_project(stored, _names(i))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table built separately for the earlier and the later seeded seasons, then
    concatenated: what adding a new season to stored earlier seasons produces."""
    i = _inputs(spark, data_dir)
    first, last = i.seeds.agg(F.min("Season"), F.max("Season")).first()
    if first is None:
        return _features(i)
    middle = (first + last) // 2
    earlier = build_season_features(i, seasons=list(range(first, middle + 1)))
    later = build_season_features(i, seasons=list(range(middle + 1, last + 1)))
    return concat_seasons([earlier, later])


def round_whole_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and box means and count differentials of every team, as whole numbers."""
    return rounded_whole(team_season_table(_inputs(spark, data_dir)))


def round_3dp_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting fractions, win rates and efficiency differentials of every team to three decimals."""
    return rounded_3dp(team_season_table(_inputs(spark, data_dir)))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n feature rows by (Season, TeamID), a few columns, for checking by eye."""
    cols = ["Season", "TeamID", "TeamName", SEED_FEATURE, "PointsScoredDiff", LABEL]
    return _features(_inputs(spark, data_dir)).select(*cols).orderBy("Season", "TeamID").limit(n)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation and range of every numeric feature-table column."""
    return summaries.column_summary(_features(_inputs(spark, data_dir)), FEATURES + [LABEL])


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and column of the feature table, how far its distribution lies from that of all earlier seasons."""
    return drift.distribution_gaps(_features(_inputs(spark, data_dir)), FEATURES + [LABEL])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shooting fractions and rank of the feature table with nulls set to the column mean."""
    f = _stored_features(_inputs(spark, data_dir))
    return prep.impute_mean(f, MEAN_IMPUTED).select(*K, *MEAN_IMPUTED)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per feature-table column after mean imputation (columns with any)."""
    f = _stored_features(_inputs(spark, data_dir))
    return prep.null_counts(prep.impute_mean(f, MEAN_IMPUTED), FEATURE_TABLE_COLUMNS)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table after mean imputation with every remaining missing number set to 0."""
    f = _stored_features(_inputs(spark, data_dir))
    filled = prep.fill_zero(prep.impute_mean(f, MEAN_IMPUTED), FEATURES + [LABEL])
    return filled.select(*K, "TeamName", *[F.col(f"`{c}`") for c in FEATURES + [LABEL]])


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled feature table with the 59 features as population z-scores."""
    filled = fill_zero(spark, data_dir)
    return prep.standardize(filled, FEATURES)


def export_features(
    spark: SparkSession, data_dir: str, path: str | None = None, seasons: list[int] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """The feature table written as headed CSV to `path` (by default below a new run folder), read back by name."""
    features = season_features(spark, data_dir, seasons, fmt)
    path = path or new_run_folder(spark, "export_features") + "/features"
    write_table(features, path, "csv")
    return read_table_back(spark, path, features.schema, "csv")


# ---------------------------------------------------------------------------------------------
# Batch preparation


def _model_ready(spark: SparkSession, data_dir: str) -> ModelReadyRun:
    return run_model_ready(spark, _inputs(spark, data_dir), new_run_folder(spark, "model_ready_features"))


def model_ready_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run; returns (Season, TeamID, feature, value) of the kept standardized features."""
    return _model_ready(spark, data_dir).long()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 59 standardized features."""
    f = _stored_features(_inputs(spark, data_dir))
    filled = prep.fill_zero(prep.impute_mean(f, MEAN_IMPUTED), FEATURES + [LABEL])
    z = prep.standardize(filled, FEATURES)
    return prep.correlation_matrix(z, FEATURES)


def prune_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the 59 features are dropped for correlating above 0.9 with an earlier one."""
    return prep.prune_correlated(correlation_matrix(spark, data_dir), FEATURES)


def export_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation matrix written as a labelled square table, read back."""
    corr = correlation_matrix(spark, data_dir)
    return export_square_matrix(corr, FEATURES, new_run_folder(spark, "export_corr_matrix") + "/corr_matrix")


def standardized_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of the standardized PointsScoredDiff over all seasons."""
    f = _stored_features(_inputs(spark, data_dir))
    filled = prep.fill_zero(prep.impute_mean(f, MEAN_IMPUTED), FEATURES + [LABEL])
    z = prep.standardize(filled, ["PointsScoredDiff"])
    return summaries.histogram(z, "PointsScoredDiff", [], 20)


# ---------------------------------------------------------------------------------------------
# Stages


def save_stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the seeded teams as a per-season stage, re-store the last season, read all back."""
    from tipoff.schemas import BIGINT, INT, STRING
    from pyspark.sql.types import StructField, StructType

    stage = tourney_teams(spark, data_dir)
    folder = new_run_folder(spark, "save_stage") + "/tourney_teams"
    save_stage(stage, folder)
    last = stage.agg(F.max("Season")).first()[0]
    if last is not None:
        save_stage(stage.where(F.col("Season") == F.lit(last)), folder)
    schema = StructType(
        [StructField("Season", INT), StructField("TeamID", BIGINT), StructField("TeamName", STRING)]
    )
    return load_stage(spark, folder, schema)


def load_stage_job(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Store the seeded teams as a per-season stage and read one season back."""
    from tipoff.schemas import BIGINT, INT, STRING
    from pyspark.sql.types import StructField, StructType

    i = _inputs(spark, data_dir)
    stage = tourney_teams(spark, data_dir)
    folder = new_run_folder(spark, "load_stage") + "/tourney_teams"
    save_stage(stage, folder)
    if season is None:
        season = i.seeds.agg(F.max("Season")).first()[0]
    schema = StructType(
        [StructField("Season", INT), StructField("TeamID", BIGINT), StructField("TeamName", STRING)]
    )
    return load_stage(spark, folder, schema, season)


# ---------------------------------------------------------------------------------------------
# Distribution summaries


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, regular-season games by day in 20 bins."""
    i = _inputs(spark, data_dir)
    return summaries.histogram(game_ops.filter_regular_season(i.games), "DayNum", ["Season"], 20)


def seed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, seeded teams by numeric seed in 16 bins."""
    return summaries.histogram(tournament.parse_seed(_inputs(spark, data_dir).seeds), SEED_FEATURE, ["Season"], 16)


def rank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, SEL pre-tournament ranks in 20 bins."""
    snap = ratings.ranking_snapshot(_inputs(spark, data_dir).rankings)
    return summaries.histogram(snap, RANK_FEATURE, ["Season"], 20)


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, 20-bin histograms of per-game and season-mean scoring and defence metrics.

    Only the columns these metrics come from are read: the games scan keeps the scores and
    the opponent's possession inputs, and the season means are those of the two scores.
    """
    i = _inputs(spark, data_dir)
    rows = _rows(i, ["Season", "TeamID", "OppID", "TeamScore", "OppScore", "TeamDE"])
    means = rows.groupBy(*K).agg(*avg_ops.season_mean_aggs(["TeamScore", "OppScore"]))
    diffs = avg_ops.join_opponent_averages(rows, means, ["OppScore"]).withColumn(
        "PointsScoredDiff", avg_ops.differential_columns()["PointsScoredDiff"]
    )
    per_game = diffs.select(
        "Season",
        F.col("TeamScore").cast("double").alias("TeamScore"),
        F.col("OppScore").cast("double").alias("OppScore"),
        F.col("TeamDE").alias("TeamDE"),
        F.col("PointsScoredDiff").alias("PointsScoredDiff"),
    )
    game_long = per_game.unpivot(["Season"], ["TeamScore", "OppScore", "TeamDE", "PointsScoredDiff"], "column_name", "v")
    team_means = means.select(*K, F.col("TeamScore").alias("TeamScore_mean")).join(
        diffs.groupBy(*K).agg(F.avg("PointsScoredDiff").alias("PointsScoredDiff_mean")),
        on=K,
        how="inner",
    )
    team_long = team_means.unpivot(["Season"], ["TeamScore_mean", "PointsScoredDiff_mean"], "column_name", "v")
    return summaries.histogram(game_long.unionByName(team_long), "v", ["Season", "column_name"], 20)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, box-plot statistics of the overall and venue win rates across teams."""
    rates = _all_win_rates(_inputs(spark, data_dir))
    return summaries.box_stats_of_columns(rates, WIN_RATE_COLUMNS[:4], ["Season"])


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, approximate quartiles of the overall and venue win rates."""
    rates = _all_win_rates(_inputs(spark, data_dir))
    return summaries.approx_quartiles_of_columns(rates, WIN_RATE_COLUMNS[:4], ["Season"])


def approx_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, approximate distinct teams playing and ranked."""
    i = _inputs(spark, data_dir)
    # Seasons with only later games keep their row, with no team.
    in_season = F.when(F.col("DayNum") < TOURNEY_CUTOFF_DAY, F.array("WTeamID", "LTeamID")).otherwise(F.array(F.lit(None).cast("bigint")))
    ids = i.games.select("Season", F.explode(in_season).alias("TeamID"))
    rsd = summaries.APPROX_DISTINCT_RSD
    played = ids.groupBy("Season").agg(F.approx_count_distinct("TeamID", rsd).alias("game_teams"))
    ranked = i.rankings.groupBy("Season").agg(F.approx_count_distinct("TeamID", rsd).alias("ranked_teams"))
    return played.join(ranked, on="Season", how="full").select(
        "Season",
        F.coalesce(F.col("game_teams"), F.lit(0)).cast("double").alias("game_teams"),
        F.coalesce(F.col("ranked_teams"), F.lit(0)).cast("double").alias("ranked_teams"),
    )


def points_diff_by_tourney_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and tournament-win count, box-plot statistics of seeded teams' PointsScoredDiff."""
    f = _features(_inputs(spark, data_dir))
    return summaries.box_stats(f, "PointsScoredDiff", ["Season", LABEL])


def joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, 2-D counts of a team's points against its opponent's mean points allowed."""
    i = _inputs(spark, data_dir)
    rows = _rows(i, ["Season", "TeamID", "OppID", "TeamScore", "OppScore"])
    means = rows.groupBy(*K).agg(*avg_ops.season_mean_aggs(["OppScore"]))
    joined = avg_ops.join_opponent_averages(rows.select("Season", "OppID", "TeamScore"), means, ["OppScore"])
    return summaries.joint_histogram(joined, "TeamScore", "OppScore_OppAvg", ["Season"], 20)


def points_diff_vs_wins_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, 2-D counts of seeded teams' PointsScoredDiff against their tournament wins."""
    f = _features(_inputs(spark, data_dir))
    return summaries.joint_histogram(f, "PointsScoredDiff", LABEL, ["Season"], 20)


def pair_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, pairwise and single 2-D counts of PointsScoredDiff, rank and tournament wins."""
    f = _features(_inputs(spark, data_dir))
    return summaries.pair_histograms(f, ["PointsScoredDiff", RANK_FEATURE, LABEL], ["Season"], 20)



# ---------------------------------------------------------------------------------------------
# Streams


def streaming_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team season averages maintained over the games table read as a stream."""
    from tipoff.streaming.games_stream import streaming_season_averages as run

    return run(spark, f"{data_dir}/games.parquet", new_run_folder(spark, "streaming_season_averages"))


def streaming_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-team win rates maintained over the games table read as a stream."""
    from tipoff.streaming.games_stream import streaming_win_rates as run

    return run(spark, f"{data_dir}/games.parquet", new_run_folder(spark, "streaming_win_rates"))


def streaming_ranking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each system's latest pre-tournament list maintained over the rankings read as a stream."""
    from tipoff.streaming.rankings_stream import streaming_ranking_snapshot as run

    return run(spark, f"{data_dir}/rankings.parquet", new_run_folder(spark, "streaming_ranking_snapshot"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above that compose several operators.

_FEATURES = f"({SEASON_FEATURES_SQL})"
_NUMERIC = FEATURES + [LABEL]


def _fill_expr(c: str) -> str:
    if c in MEAN_IMPUTED:
        return f"coalesce(f.{c}::DOUBLE, m.{c}, 0.0::DOUBLE) AS {c}"
    return f"coalesce(f.{c}, 0) AS {c}"


# Feature table after mean imputation and zero fill.
FILLED_FEATURES_SQL = f"""
WITH f AS {_FEATURES},
m AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS {c}" for c in MEAN_IMPUTED)} FROM f)
SELECT f.Season, f.TeamID, f.TeamName, {", ".join(_fill_expr(c) for c in _NUMERIC)} FROM f, m
"""

# Feature table with the 59 features as population z-scores.
STANDARDIZED_FEATURES_SQL = f"""
WITH i AS ({FILLED_FEATURES_SQL}),
st AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS m_{c}, stddev_pop({c}::DOUBLE) AS s_{c}, min({c}) = max({c}) AS k_{c}" for c in FEATURES)} FROM i)
SELECT i.Season, i.TeamID, i.TeamName,
  {", ".join(f"CASE WHEN k_{c} THEN 0.0::DOUBLE ELSE (i.{c}::DOUBLE - m_{c}) / s_{c} END AS {c}" for c in FEATURES)},
  i.{LABEL}
FROM i, st
"""

_LONG_Z = f"""
(UNPIVOT (SELECT Season, TeamID, {", ".join(FEATURES)} FROM ({STANDARDIZED_FEATURES_SQL}))
 ON {", ".join(FEATURES)} INTO NAME feature VALUE value)
"""

_FEATURE_POSITIONS = "(VALUES " + ", ".join(f"('{c}', {i})" for i, c in enumerate(FEATURES)) + ") AS p(feature, pos)"

CORRELATION_MATRIX_SQL = f"""
WITH z AS {_LONG_Z},
k AS (SELECT feature, min(value) = max(value) AS constant FROM z GROUP BY feature),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
          FROM z a JOIN z b ON a.Season = b.Season AND a.TeamID = b.TeamID GROUP BY a.feature, b.feature)
SELECT feature_a, feature_b,
  CASE WHEN ka.constant OR kb.constant THEN NULL WHEN feature_a = feature_b THEN 1.0::DOUBLE
       ELSE greatest(-1.0::DOUBLE, least(1.0::DOUBLE, r)) END AS r
FROM pairs JOIN k ka ON pairs.feature_a = ka.feature JOIN k kb ON pairs.feature_b = kb.feature
"""

PRUNE_CORRELATED_SQL = f"""
WITH c AS ({CORRELATION_MATRIX_SQL}), p AS (SELECT * FROM {_FEATURE_POSITIONS}),
d AS (SELECT DISTINCT c.feature_b FROM c JOIN p pa ON c.feature_a = pa.feature JOIN p pb ON c.feature_b = pb.feature
      WHERE pa.pos < pb.pos AND abs(c.r) > 0.9)
SELECT p.feature, d.feature_b IS NOT NULL AS dropped FROM p LEFT JOIN d ON p.feature = d.feature_b
"""

MODEL_READY_FEATURES_SQL = f"""
WITH z AS {_LONG_Z}, kept AS (SELECT feature FROM ({PRUNE_CORRELATED_SQL}) WHERE NOT dropped)
SELECT z.Season, z.TeamID, z.feature, z.value::DOUBLE AS value FROM z JOIN kept USING (feature)
"""

IMPUTE_MEAN_SQL = f"""
WITH f AS {_FEATURES},
m AS (SELECT {", ".join(f"avg({c}::DOUBLE) AS {c}" for c in MEAN_IMPUTED)} FROM f)
SELECT f.Season, f.TeamID, {", ".join(f"coalesce(f.{c}::DOUBLE, m.{c}) AS {c}" for c in MEAN_IMPUTED)} FROM f, m
"""

NULL_PROFILE_SQL = (
    f"WITH f AS {_FEATURES},\n"
    f"m AS (SELECT {', '.join(f'avg({c}::DOUBLE) AS {c}' for c in MEAN_IMPUTED)} FROM f),\n"
    "i AS (SELECT "
    + ", ".join(f"coalesce(f.{c}::DOUBLE, m.{c}) AS {c}" if c in MEAN_IMPUTED else f"f.{c}" for c in FEATURE_TABLE_COLUMNS)
    + " FROM f, m)\n"
    + "SELECT * FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM i" for c in FEATURE_TABLE_COLUMNS)
    + ") WHERE null_count > 0"
)

FEATURE_SUMMARY_SQL = f"WITH f AS {_FEATURES}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, stddev_pop({c}::DOUBLE) AS sd, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM f"
    for c in _NUMERIC
)

PREVIEW_SQL = f"""
SELECT Season, TeamID, TeamName, ncaatourneyseed, PointsScoredDiff, TourneyWins FROM {_FEATURES}
ORDER BY Season, TeamID LIMIT 5
"""

KEEP_TOURNEY_TEAMS_SQL = f"""
SELECT * FROM ({SEASON_AVERAGES_SQL}) a WHERE EXISTS (SELECT 1 FROM seeds s WHERE s.Season = a.Season AND s.TeamID = a.TeamID)
"""

READ_INPUTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ["games", "teams", "rankings", "tourney_results", "seeds"]
)


def _histogram_sql(values: str, groups: list[str], n: int, keep_empty: bool = True) -> str:
    """Equal-width bins of `x` in `values` per group, the grid of every bin when `keep_empty`."""
    g = ", ".join(groups)
    gsel = (g + ", ") if groups else ""
    on = " AND ".join(f"v.{c} = r.{c}" for c in groups) or "TRUE"
    gb = f"GROUP BY {g}" if groups else ""
    using = f"USING ({g}, bin)" if groups else "USING (bin)"
    return f"""
WITH v AS (SELECT {gsel}x::DOUBLE AS x FROM ({values}) WHERE x IS NOT NULL),
r AS (SELECT {gsel}CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS rlo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS rhi FROM v {gb}),
c AS (SELECT {", ".join("v." + c for c in groups) + ", " if groups else ""}
             CAST(least(floor(round({n}.0::DOUBLE * (v.x - r.rlo) / (r.rhi - r.rlo), 9)), {n - 1}) AS INTEGER) AS bin,
             count(*) AS cnt
      FROM v JOIN r ON {on} GROUP BY ALL),
grid AS (SELECT {gsel}rlo, rhi, CAST(unnest(range(0, {n})) AS INTEGER) AS bin FROM r)
SELECT {gsel}bin, rlo + bin * (rhi - rlo) / {n}.0::DOUBLE AS lo, rlo + (bin + 1) * (rhi - rlo) / {n}.0::DOUBLE AS hi,
       coalesce(cnt, 0) AS count
FROM grid LEFT JOIN c {using}
"""


HISTOGRAM_SQL = _histogram_sql("SELECT Season, DayNum AS x FROM games WHERE DayNum < 134", ["Season"], 20)
SEED_HISTOGRAM_SQL = _histogram_sql(
    "SELECT Season, CAST(regexp_extract(Seed, '([0-9]+)', 1) AS INTEGER) AS x FROM seeds", ["Season"], 16
)
RANK_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT Season, {RANK_FEATURE} AS x FROM ({RANKING_SNAPSHOT_SQL})", ["Season"], 20
)
STANDARDIZED_DIFF_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT PointsScoredDiff AS x FROM ({STANDARDIZED_FEATURES_SQL})", [], 20
)

_METRIC_VALUES = f"""
SELECT Season, 'TeamScore' AS column_name, TeamScore AS x FROM ({TEAM_ROWS_WITH_METRICS_SQL})
UNION ALL SELECT Season, 'OppScore', OppScore FROM ({TEAM_ROWS_WITH_METRICS_SQL})
UNION ALL SELECT Season, 'TeamDE', TeamDE FROM ({TEAM_ROWS_WITH_METRICS_SQL})
UNION ALL SELECT Season, 'PointsScoredDiff', PointsScoredDiff FROM ({OPPONENT_DIFFERENTIALS_SQL})
UNION ALL SELECT Season, 'TeamScore_mean', TeamScore FROM ({SEASON_AVERAGES_SQL})
UNION ALL SELECT Season, 'PointsScoredDiff_mean', PointsScoredDiff FROM ({AVERAGE_DIFFERENTIALS_SQL})
"""

METRIC_HISTOGRAMS_SQL = _histogram_sql(_METRIC_VALUES, ["Season", "column_name"], 20)


def _box_sql(values: str, groups: list[str]) -> str:
    g = ", ".join(groups)
    on = " AND ".join(f"v.{c} = q.{c}" for c in groups)
    return f"""
WITH v AS (SELECT {g}, x::DOUBLE AS x FROM ({values}) WHERE x IS NOT NULL),
q AS (SELECT {g}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY {g})
SELECT {", ".join("q." + c for c in groups)}, q.n, q.q1, q.median, q.q3,
  min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON {on} GROUP BY ALL
"""


BOX_STATS_SQL = _box_sql(
    " UNION ALL ".join(
        f"SELECT Season, '{c}' AS column_name, {c} AS x FROM ({WIN_PERCENTAGES_SQL})" for c in WIN_RATE_COLUMNS[:4]
    ),
    ["Season", "column_name"],
)

POINTS_DIFF_BY_TOURNEY_WINS_SQL = _box_sql(
    f"SELECT Season, TourneyWins, PointsScoredDiff AS x FROM {_FEATURES}", ["Season", "TourneyWins"]
)


def _joint_sql(values: str, n: int = 20) -> str:
    """2-D bin counts of (x, y) per Season; each axis by its own per-season range."""

    def rng(col: str) -> str:
        return (
            f"SELECT Season, CASE WHEN min({col}) = max({col}) THEN min({col}) - 0.5 ELSE min({col}) END AS lo, "
            f"CASE WHEN min({col}) = max({col}) THEN max({col}) + 0.5 ELSE max({col}) END AS hi "
            f"FROM v WHERE {col} IS NOT NULL GROUP BY Season"
        )

    return f"""
WITH v AS (SELECT Season, x::DOUBLE AS x, y::DOUBLE AS y FROM ({values})),
rx AS ({rng("x")}), ry AS ({rng("y")})
SELECT v.Season,
  CAST(least(floor(round({n}.0::DOUBLE * (v.x - rx.lo) / (rx.hi - rx.lo), 9)), {n - 1}) AS INTEGER) AS x_bin,
  CAST(least(floor(round({n}.0::DOUBLE * (v.y - ry.lo) / (ry.hi - ry.lo), 9)), {n - 1}) AS INTEGER) AS y_bin,
  count(*) AS count
FROM v JOIN rx ON v.Season = rx.Season JOIN ry ON v.Season = ry.Season
WHERE v.x IS NOT NULL AND v.y IS NOT NULL GROUP BY ALL
"""


JOINT_DISTRIBUTION_SQL = _joint_sql(
    f"SELECT j.Season, tr.TeamScore AS x, j.OppScore_OppAvg AS y FROM ({TEAM_ROWS_WITH_METRICS_SQL}) tr "
    f"JOIN (SELECT Season, TeamID, OppScore AS OppScore_OppAvg FROM ({SEASON_AVERAGES_SQL})) j "
    "ON tr.Season = j.Season AND tr.OppID = j.TeamID"
)

POINTS_DIFF_VS_WINS_JOINT_SQL = _joint_sql(f"SELECT Season, PointsScoredDiff AS x, TourneyWins AS y FROM {_FEATURES}")


def _pair_sql(cols: list[str], n: int = 20) -> str:
    ranges = ", ".join(
        f"r{i} AS (SELECT Season, CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo, "
        f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi FROM f WHERE {c} IS NOT NULL GROUP BY Season)"
        for i, c in enumerate(cols)
    )
    bins = ", ".join(
        f"CASE WHEN f.{c} IS NOT NULL THEN CAST(least(floor(round({n}.0::DOUBLE * (f.{c}::DOUBLE - r{i}.lo) / (r{i}.hi - r{i}.lo), 9)), {n - 1}) AS INTEGER) END AS b{i}"
        for i, c in enumerate(cols)
    )
    joins = " ".join(f"LEFT JOIN r{i} ON f.Season = r{i}.Season" for i in range(len(cols)))
    parts = " UNION ALL ".join(
        f"SELECT Season, '{a}' AS x_col, '{b}' AS y_col, b{i} AS x_bin, b{j} AS y_bin FROM b"
        f" WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL"
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
    )
    return f"""
WITH f AS {_FEATURES}, {ranges},
b AS (SELECT f.Season, {bins} FROM f {joins})
SELECT Season, x_col, y_col, x_bin, y_bin, count(*) AS count FROM ({parts}) GROUP BY ALL
"""


PAIR_DISTRIBUTIONS_SQL = _pair_sql(["PointsScoredDiff", RANK_FEATURE, LABEL])

INPUT_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, count(*) - count({f.name}) AS null_count FROM {t}"
    for t, schema in INPUT_SCHEMAS.items()
    for f in schema.fields
)

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in INPUT_SCHEMAS
)

LOAD_STAGE_SQL = f"""
SELECT * FROM ({TOURNEY_TEAMS_SQL}) WHERE Season = (SELECT max(Season) FROM seeds)
"""

SAVE_STAGE_SQL = TOURNEY_TEAMS_SQL

STREAMING_SEASON_AVERAGES_SQL = f"""
SELECT Season, TeamID, count(*) AS games, avg(TeamScore) AS TeamScore, avg(OppScore) AS OppScore,
       avg(TeamOE) AS TeamOE, avg(TeamDE) AS TeamDE, avg(Pace) AS Pace
FROM ({TEAM_ROWS_WITH_METRICS_SQL}) GROUP BY Season, TeamID
"""

STREAMING_WIN_RATES_SQL = f"""
SELECT o.Season, o.TeamID, g.games, o.allgameswinperc, v.homewinperc, v.awaywinperc, v.neutwinperc,
       l.last10gameswinperc
FROM ({WIN_PCT_OVERALL_SQL}) o JOIN ({WIN_PCT_BY_VENUE_SQL}) v USING (Season, TeamID)
JOIN ({WIN_PCT_LAST_N_SQL}) l USING (Season, TeamID)
JOIN (SELECT Season, TeamID, count(*) AS games FROM ({TEAM_ROWS_WITH_METRICS_SQL}) GROUP BY Season, TeamID) g
  USING (Season, TeamID)
"""

STREAMING_RANKING_SNAPSHOT_SQL = PRE_TOURNEY_RANKS_SQL

FEATURE_DRIFT_SQL = f"""
WITH f AS ({SEASON_FEATURES_SQL}),
v AS (FROM (SELECT Season, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in FEATURES + [LABEL])} FROM f)
      UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(FEATURES + [LABEL])}))),
s AS (SELECT DISTINCT Season AS target FROM f WHERE Season > (SELECT min(Season) FROM f)),
p AS (SELECT target, column_name, value, Season = target AS own FROM v JOIN s ON Season <= target),
c AS (SELECT *, count(value) FILTER (own) OVER whole AS n, count(value) FILTER (NOT own) OVER whole AS n_earlier,
             count(value) FILTER (own) OVER up_to AS k, count(value) FILTER (NOT own) OVER up_to AS k_earlier
      FROM p WINDOW whole AS (PARTITION BY target, column_name), up_to AS (PARTITION BY target, column_name ORDER BY value NULLS LAST))
SELECT target AS Season, column_name, n, n_earlier,
       CASE WHEN n > 0 AND n_earlier > 0 THEN max(abs(k / n - k_earlier / n_earlier)) END AS gap
FROM c GROUP BY target, column_name, n, n_earlier
"""
