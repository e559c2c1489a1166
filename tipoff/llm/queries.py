"""The corpus operators as jobs over a folder of tables: each takes (spark, data_dir) and returns a compact report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.llm.labels import held_out
from tipoff.llm.languages import fit_languages, label_languages
from tipoff.llm.mixture import mixture
from tipoff.llm.nbsvm import fit_quality, score_quality
from tipoff.llm.personal_data import PATTERNS, find_personal_data
from tipoff.llm.phrase_index import contamination
from tipoff.llm.quality_rules import judged_documents
from tipoff.llm.repeated_passages import without_repeats
from tipoff.llm.similar_sets import similar_documents
from tipoff.llm.token_files import read_token_files, write_token_files
from tipoff.llm.toxicity import fit_lexicon, score_texts
from tipoff.llm.url_rules import Rule, judge_urls
from tipoff.session import new_run_folder


#: Sites and sections that a crawl keeps or leaves out.
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of `documents`: those connected by 80 % or more shared 5-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """`documents` without the 50-word passages that a document with a smaller doc_id has."""
    kept = without_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture takes that brings the sources to their target sizes."""
    rows, taken = mixture(_table(spark, data_dir, "documents"))
    words = taken.groupBy("row_id").agg(F.sum("words").alias("taken"))
    return rows.join(words, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold 10-word passages of `benchmark`, how many of their words, and of which items."""
    found = contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    names = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), names.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level tokenizer's file, from `folder` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' token ids to files and describe each document from what the files hold."""
    from tokenizers import Tokenizer

    path = new_run_folder(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer, path)
    return read_token_files(docs.sparkSession, path, Tokenizer.from_str(tokenizer).get_vocab_size())


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of `documents` in compressed files: where each document starts, its length and checksum."""
    return tokenized(_table(spark, data_dir, "documents"), tokenizer_json())


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a crawl keeps each of `pages`, and by which rule."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in `documents`, and which they keep."""
    return judged_documents(_table(spark, data_dir, "documents"), ["doc_id"]).select("doc.doc_id", "*").drop("doc")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each of `documents` is toxic, learned from `labels`; a fifth of them is held out."""
    docs = _table(spark, data_dir, "documents")
    scored = score_texts(docs, fit_lexicon(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each of `documents` is of good quality, learned from `labels`; a fifth of them is held out."""
    docs = _table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, _table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where `documents` hold personal data: counts of each kind, and all spans as kind:start:end."""
    found = find_personal_data(_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, PATTERNS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.array_sort(F.concat("base", "added"))).alias("spans")
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each of `documents` and its share of the text, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    labelled = label_languages(docs, fit_languages(docs.where(~held)))
    return labelled.select("doc_id", held.alias("held_out"), F.col("lang").alias("lang_pred"), "score")
