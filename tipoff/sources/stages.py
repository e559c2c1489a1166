"""Writing and reading stage tables and exports.

A stage is a table stored per season (`Season=...` sub-folders). Writing a stage replaces the
stored rows of exactly the seasons being written and leaves every other season as it was
(dynamic partition overwrite), so a re-run of one season never touches the others. Reading one
season back prunes the other partitions at listing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tipoff.sources.inputs import conform


def _writer(df: DataFrame, fmt: str):
    w = df.write.format(fmt)
    if fmt != "csv":
        return w
    # Spark's CSV writer trims values by default; names with edge spaces must stay as they are.
    return (
        w.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def _reader(spark: SparkSession, fmt: str, schema: StructType):
    """Parquet binds `schema` by name, so a table without rows has its columns. CSV keeps the header's order."""
    r = spark.read.format(fmt)
    return r.option("header", True) if fmt == "csv" else r.schema(schema)


def save_stage(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Store `df` partitioned by Season, replacing only the seasons present in `df`. Parquet is compressed with zstd."""
    writer = _writer(df, fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    (
        writer
        .partitionBy("Season")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(folder)
    )


def load_stage(
    spark: SparkSession, folder: str, schema: StructType, season: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A stored stage with its declared columns and types; one season when `season` is given.

    Season comes back from the folder names; it is re-selected into the declared position.
    """
    df = _reader(spark, fmt, schema).load(folder)
    if season is not None:
        df = df.where(F.col("Season") == F.lit(season))
    return conform(df, schema, folder)


def save_seasons(df: DataFrame, folder: str, seasons: list[int], fmt: str = "parquet") -> None:
    """As `save_stage`, and leaves an empty table for each of `seasons` that `df` has no rows of."""
    save_stage(df.where(F.col("Season").isin(seasons)), folder, fmt)
    found = {r.Season for r in df.select("Season").distinct().collect()}
    for season in sorted(set(seasons) - found):
        _writer(df.drop("Season").limit(0), fmt).mode("overwrite").save(f"{folder}/Season={season}")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", replace: bool = False) -> None:
    """Write a table. If `path` already holds one, it is replaced with `replace`; otherwise that fails."""
    _writer(df, fmt).mode("overwrite" if replace else "errorifexists").save(path)


def read_table_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table written by `write_table`, bound by name to `schema`."""
    return conform(_reader(spark, fmt, schema).load(path), schema, path)


def square_matrix(corr: DataFrame, features: list[str]) -> DataFrame:
    """A long (feature_a, feature_b, r) matrix as a square table: `feature`, then one column per
    feature, rows in feature order."""
    order = F.create_map(*[x for i, c in enumerate(features) for x in (F.lit(c), F.lit(i))])
    wide = corr.groupBy("feature_a").pivot("feature_b", features).agg(F.first("r"))
    return (
        wide.withColumn("_pos", order[F.col("feature_a")])
        .orderBy("_pos")
        .select(F.col("feature_a").alias("feature"), *[F.col(f"`{f}`").cast("double").alias(f) for f in features])
    )


def square_matrix_schema(features: list[str]) -> StructType:
    return StructType(
        [StructField("feature", StringType(), True)] + [StructField(f, DoubleType(), True) for f in features]
    )


def export_square_matrix(corr: DataFrame, features: list[str], path: str, fmt: str = "csv", replace: bool = False) -> DataFrame:
    """Write the matrix as a labelled square table (row labels first) and read it back.

    The matrix is small (width by width), so it is written as one file.
    """
    write_table(square_matrix(corr, features).coalesce(1), path, fmt, replace)
    return read_table_back(corr.sparkSession, path, square_matrix_schema(features), fmt)
