"""Reading the five raw inputs with declared schemas.

Columns are bound by name and cast to the declared types, so files whose columns come in
another order, or carry extra columns, read the same. A missing table fails the job with an
error that names it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.schemas import INPUT_SCHEMAS

TABLE_NAMES = list(INPUT_SCHEMAS)


class MissingInputError(FileNotFoundError):
    """An input table, or a column of it, is not where the job expects it."""


@dataclass(frozen=True)
class Inputs:
    """The five raw inputs as lazy DataFrames."""

    games: DataFrame
    teams: DataFrame
    rankings: DataFrame
    tourney_results: DataFrame
    seeds: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.table(n)) for n in TABLE_NAMES]


def _table_path(data_dir: str, name: str, fmt: str) -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise MissingInputError(f"input table '{table}' lacks column(s) {missing}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One input table, bound by name and cast to its declared schema.

    `fmt` is "parquet" or "csv" (headed, all text, cast by name afterwards so that an explicit
    schema never binds by position).
    """
    schema = INPUT_SCHEMAS[name]
    path = _table_path(data_dir, name, fmt)
    try:
        if fmt == "parquet":
            raw = spark.read.parquet(path)
        elif fmt == "csv":
            raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)
        else:
            raise ValueError(f"unsupported input format '{fmt}'")
        columns = raw.columns
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise MissingInputError(f"input table '{name}' not found at {path}") from err
        raise
    del columns
    return conform(raw, schema, name)


def read_inputs(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Inputs:
    """All five inputs. Fails naming the first missing table."""
    return Inputs(**{n: read_table(spark, data_dir, n, fmt) for n in TABLE_NAMES})


def input_row_counts(inputs: Inputs) -> DataFrame:
    """One row per input table with its row count, repeated and null-holding rows included.

    The five counts run as one job: each table contributes a single partial count row.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in inputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
