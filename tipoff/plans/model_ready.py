"""The batch run: the feature table of all seasons, imputed, standardized and pruned.

Each step writes its table below a run folder and the next step reads it back, which cuts
the lineage (a lost executor never re-runs the whole feature plan) and leaves every stage for
inspection:

1. `features_concatenated`: the 63-column feature table of all chosen seasons.
2. `null_counts_after_mean_fill`: nulls per column after the shooting rates and the rank are
   filled with their column means.
3. `features_nan_filled`: every remaining null number set to 0 (the team name stays null).
4. `features_standardized`: the 59 features as population z-scores (a constant column is 0).
5. `corr_matrix`: the 59 x 59 Pearson matrix as a labelled square table.
6. `features_final`: Season, TeamID, TeamName, the kept features and TourneyWins, where a
   feature is dropped when an earlier one correlates above the threshold with it.

Statistics are pooled over all chosen seasons, so a value depends on that choice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.prep import (
    PRUNE_THRESHOLD,
    column_means,
    correlation_matrix,
    fill_zero,
    impute_mean,
    null_counts,
    prune_correlated,
    standardize,
    standardize_stats,
    to_long,
)
from tipoff.plans.features import season_features
from tipoff.schemas import FEATURE_TABLE_COLUMNS, FEATURES, LABEL, MEAN_IMPUTED
from tipoff.sources.inputs import Inputs
from tipoff.sources.stages import export_square_matrix, write_table


@dataclass(frozen=True)
class ModelReadyRun:
    """Results of one batch run; every DataFrame reads a table written below `folder`."""

    folder: str
    features: DataFrame
    null_counts: DataFrame
    filled: DataFrame
    standardized: DataFrame
    correlation: DataFrame
    pruning: DataFrame
    kept: list[str]
    final: DataFrame

    def long(self) -> DataFrame:
        """(Season, TeamID, feature, value): one row per team-season and kept feature."""
        return to_long(self.standardized, ["Season", "TeamID"], self.kept)


def _persist_as(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return spark.read.parquet(path)


def model_ready_features(
    spark: SparkSession,
    inputs: Inputs,
    folder: str,
    seasons: list[int] | None = None,
    threshold: float = PRUNE_THRESHOLD,
) -> ModelReadyRun:
    """Run the batch preparation and write its stage tables below `folder` (a new folder)."""
    features = _persist_as(spark, season_features(inputs, seasons), f"{folder}/features_concatenated")

    imputed = impute_mean(features, MEAN_IMPUTED, column_means(features, MEAN_IMPUTED))
    nulls = _persist_as(spark, null_counts(imputed, FEATURE_TABLE_COLUMNS), f"{folder}/null_counts_after_mean_fill")

    filled = _persist_as(spark, fill_zero(imputed, FEATURES + [LABEL]), f"{folder}/features_nan_filled")

    z = standardize(filled, FEATURES, standardize_stats(filled, FEATURES))
    standardized = _persist_as(spark, z, f"{folder}/features_standardized")

    corr = correlation_matrix(standardized, FEATURES)
    export_square_matrix(corr, FEATURES, f"{folder}/corr_matrix")
    pruning = prune_correlated(corr, FEATURES, threshold)
    # At most one name per feature comes back to the driver: the output schema depends on it.
    dropped = {r["feature"] for r in pruning.where(F.col("dropped")).select("feature").collect()}
    kept = [f for f in FEATURES if f not in dropped]

    final_cols = ["Season", "TeamID", "TeamName", *kept, LABEL]
    write_table(standardized.select(*[F.col(f"`{c}`") for c in final_cols]), f"{folder}/features_final", "csv")
    final = spark.read.parquet(f"{folder}/features_standardized").select(*[F.col(f"`{c}`") for c in final_cols])

    return ModelReadyRun(
        folder=folder,
        features=features,
        null_counts=nulls,
        filled=filled,
        standardized=standardized,
        correlation=corr,
        pruning=pruning,
        kept=kept,
        final=final,
    )

