"""A streaming sink that keeps every micro-batch's changed rows, and the reader of its latest state.

Each micro-batch of an `update`-mode query is written to its own `batch_id=N` partition. A
batch that is replayed after a failure overwrites exactly its own partition, so a restart
neither loses nor double-counts rows. The current table is, per key, the row of the highest
batch id; reading it is one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def source_pattern(spark: SparkSession, path: str) -> str:
    """A file-stream path for `path`: a folder of arriving files as is, or a single table file
    as a one-name glob (file streams watch folders or globs, not plain files)."""
    # Asked of the path's own file system, which need not be this machine's.
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark._jsc.hadoopConfiguration())
    if system.exists(file) and system.getFileStatus(file).isFile():
        folder, _, name = path.rpartition("/")
        return f"{folder}/{{{name}}}" if folder else f"{{{name}}}"
    return path


def batch_log_writer(folder: str, summarize: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each batch, or its summary, as partition `batch_id=<id>` of `folder`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            (summarize(batch) if summarize else batch).withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(folder)
        )

    return write


def read_log(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All batches' rows; `schema` is that of a batch."""
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])).parquet(folder)


def latest_rows(spark: SparkSession, folder: str, schema: StructType, key: list[str], columns: list[str]) -> DataFrame:
    """Per key, the values of the last batch that changed it: the stream's current table.

    `schema` is that of the updates, so a log without rows gives an empty table.
    """
    log = read_log(spark, folder, schema)
    values = F.struct(*[F.col(c) for c in columns])
    latest = log.groupBy(*key).agg(F.max_by(values, F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*key, *[F.col("_v")[c].alias(c) for c in columns])


def run_until_caught_up(
    stream: DataFrame,
    log_folder: str,
    checkpoint: str,
    output_mode: str = "update",
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Process everything the source holds now, then stop (a restartable catch-up run)."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_log_writer(log_folder, summarize))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
