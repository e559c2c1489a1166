"""Labelled rows for fitting: which may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Parts of a training sample.
PARTS = 4


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no model learns from; also for those without doc_id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(text, label 0 or 1, calibrates, part below `PARTS`) of at most `rows` labelled documents, chosen by a hash of doc_id.

    The sample's ids are chosen from `labels` alone and are few, so texts are read once and not shuffled. Null
    labels are left out. A doc_id with several labels counts as 1 if any is. `calibrates` is true in the first part.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)).cast("int")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("label").cast("int").alias("label"), (part == 0).alias("calibrates"), part.alias("part")
    )
