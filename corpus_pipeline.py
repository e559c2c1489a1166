"""From raw documents to training tokens: quality rules, near-duplicates, benchmark passages, mixture, token files.

Each stage takes (spark, docs, data_dir) and works on all that its predecessor kept. Its result is written as
Parquet and read again for the next one, so a lost executor never costs more than one stage. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.mixture import mixed_documents
from tipoff.llm.phrase_index import contamination
from tipoff.llm.quality_rules import judged_documents
from tipoff.llm.queries import tokenized, tokenizer_json
from tipoff.llm.similar_sets import similar_documents
from tipoff.session import checkpointed, numbered_rows


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judged_documents(docs).where("kept").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id. Blank texts link with nothing and stay."""
    rows = numbered_rows(docs)
    groups = similar_documents(rows.select(F.col("row_id").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row_id"), "component_id")
    members = checkpointed(groups.join(rows.select("row_id", "doc.doc_id"), "row_id"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id"))["row_id"]
    chosen = members.groupBy("component_id").agg(first.alias("row_id"))
    others = checkpointed(members.join(chosen, "row_id", "left_anti").select("row_id"), "others")
    return rows.join(others, "row_id", "left_anti").select("doc.*")


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = numbered_rows(docs)
    found = contamination(rows.select(F.col("row_id").alias("doc_id"), "doc.text"), items)
    hit = checkpointed(found.where("n_hit > 0").select(F.col("doc_id").alias("row_id")), "contaminated")
    return rows.join(hit, "row_id", "left_anti").select("doc.*")


def in_target_shares(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The words that a mixture with target weights for the sources takes, as documents."""
    return mixed_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Compressed token files of the documents, described by document."""
    return tokenized(docs, tokenizer_json())


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_each_group),
    ("benchmark passages", free_of_benchmarks),
    ("source mixture", in_target_shares),
    ("token files", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's `documents`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
