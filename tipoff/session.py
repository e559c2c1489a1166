"""Where jobs write their tables: a fresh folder under the session's checkpoint folder.

On a cluster `spark.checkpoint.dir` names a shared folder every executor can reach; jobs write
their side tables and lineage cuts below it, one new sub-folder per run, so that no run
overwrites another's output. Only a local-mode session without that setting gets a new
temporary folder, which is then set as its checkpoint folder.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python worker gets at once, unless the session sets its own limit.
BATCH_BYTES = 4 << 20


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set in local mode when missing)."""
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors; jobs write their tables there"
        )
    folder = tempfile.mkdtemp(prefix="tipoff-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this call, below the checkpoint folder (not yet created)."""
    return f"{checkpoint_folder(spark)}/tipoff-runs/{job}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame, name: str = "stage") -> DataFrame:
    """`df` computed once and written as Parquet below the checkpoint folder; the result reads it.

    This cuts the lineage as `DataFrame.checkpoint` does, but computes the plan once (an
    unpersisted checkpoint computes it again to write it), stores it columnar, and gives the
    planner the stored size for its join choices. Side tables may hold whole texts, so they are
    compressed more tightly than Spark's default.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


@contextmanager
def temporary_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As `checkpointed`, for a table that is only read inside the `with` block; its new folder is removed at the end.

    What the block derives from the table must be written before the block ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path, compression="zstd")
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """A few rows from the driver, with the named columns.

    They go to Spark as an Arrow table. From a list of tuples, Spark would read them in Python workers of another kind than SQL's,
    and every executor would keep both kinds in memory.
    """
    values = zip(*rows) if rows else [()] * len(columns)
    return spark.createDataFrame(pa.table([pa.array(x, kind) for x, kind in zip(values, columns.values())], names=list(columns)))


def numbered_rows(df: DataFrame) -> DataFrame:
    """(row_id, doc): each row of `df` as a struct, under a number of its own that is the same on every read.

    The number is the row's place in its Parquet file, so a table that is read from files is not copied. Anything else is stored first.
    """
    if not re.fullmatch(r"Relation.*\] parquet\s*", df._jdf.queryExecution().analyzed().toString()):
        df = checkpointed(df, "rows")
    files = df.select("_metadata.file_path").distinct().orderBy("file_path").collect()
    numbers = small_table(df.sparkSession, [(r.file_path, i << 40) for i, r in enumerate(files)], file_path=pa.string(), file_base=pa.int64())
    placed = df.select(F.struct("*").alias("doc"), "_metadata.file_path", "_metadata.row_index")
    return placed.join(F.broadcast(numbers), "file_path").select((F.col("file_base") + F.col("row_index")).alias("row_id"), "doc")


def ship_package(spark: SparkSession) -> None:
    """Give this package to the executors' Python workers, once a session.

    Jobs whose functions run in Python workers call this, so the package need not be installed there. Workers also get smaller
    batches from then on: at Spark's own limit, one batch of long texts or index shards takes 64 MB there and as much in the JVM.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    package = os.path.dirname(os.path.abspath(__file__))
    name = f"{os.path.basename(package)}-package"
    sc = spark.sparkContext
    if f"{name}.zip" not in sc._python_includes:
        base = os.path.join(tempfile.mkdtemp(prefix=f"{name}-"), name)
        sc.addPyFile(shutil.make_archive(base, "zip", os.path.dirname(package), os.path.basename(package)))
