"""Phrase and proximity search over an inverted index of word positions, for benchmark decontamination.

The index is split by documents: a shard holds, for every word of its documents, the sorted list
of positions at which it stands. A phrase is found by taking the positions of its rarest word in the shard,
shifted back to where the phrase would begin, and keeping those that the shifted lists of its other words
have as well, rarest first. Shards are independent, so a search moves no postings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.packed import pack, runs, unpack
from tipoff.llm.words import LETTERS_DIGITS, chunks, segment
from tipoff.session import checkpointed, new_run_folder, ship_package, small_table

#: Words after which a shard is closed; a longer document is one shard.
SHARD_WORDS = 1_000_000
#: Characters of the searched texts that are sent to the executors at once.
SEARCHED_AT_ONCE = 8_000_000

INDEX_SCHEMA = "shard long, doc_ids binary, doc_nulls binary, n_words binary, terms binary, counts binary, positions binary"
_ARROW = pa.schema(
    [("shard", pa.int64())] + [(x, pa.binary()) for x in ("doc_ids", "doc_nulls", "n_words", "terms", "counts", "positions")]
)


def _index_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

    def closed() -> pa.RecordBatch:
        doc_ids = pa.concat_arrays([x for x, _, _ in held])
        counts = np.concatenate([x for _, x, _ in held])
        hashes = np.concatenate([x for _, _, x in held])
        held.clear()
        # One position between documents stays free, so that no phrase runs from one into the next.
        places = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)
        order = np.argsort(hashes, kind="stable")
        starts, lengths = runs(hashes[order])
        gaps = np.diff(places[order].astype(np.int32), prepend=np.int32(0))
        row = [shard, doc_ids.fill_null(0).to_numpy().tobytes(), np.array(doc_ids.is_null()).tobytes(), counts.tobytes()]
        row += [hashes[order][starts].tobytes(), pack(lengths.astype(np.int32)), pack(gaps)]
        return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row))], schema=_ARROW)

    for batch in chunks(batches):
        words = segment(batch.column(1), LETTERS_DIGITS, lower=True)
        held.append((batch.column(0), words.counts, words.hash))
        if sum(len(x) for _, _, x in held) >= SHARD_WORDS:
            yield closed()
            shard += 1
    if held:
        yield closed()


def build_index(docs: DataFrame, path: str) -> None:
    """Index every word of every document's whole text (A-Z lower-cased) and write the shards to `path`.

    Words are runs of ASCII letters and digits and of characters beyond ASCII. Null texts have none.
    """
    ship_package(docs.sparkSession)
    docs.select("doc_id", "text").mapInArrow(_index_shards, INDEX_SCHEMA).write.option("compression", "zstd").parquet(path)


class Phrases:
    """Windows of `width` consecutive words of each text; a shorter text, but not a blank one, is one window."""

    def __init__(self, texts: list[str | None], width: int) -> None:
        words = segment(pa.array(texts, pa.string()), LETTERS_DIGITS, lower=True)
        self.terms, numbers = np.unique(words.hash, return_inverse=True)
        windows: dict[tuple[int, ...], set[int]] = {}
        for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            for i in range(a, max(b - width, a) + 1) if b > a else ():
                windows.setdefault(tuple(numbers[i : min(i + width, b)].tolist()), set()).add(k)
        self.windows = [np.array(x) for x in windows]
        self.items = [sorted(x) for x in windows.values()]


def _nearest(sorted_list: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Whether the list has a value at most `slack` from each wanted one."""
    at = np.searchsorted(sorted_list, wanted - slack)
    return sorted_list[np.minimum(at, len(sorted_list) - 1)] - wanted <= slack if slack else sorted_list[np.minimum(at, len(sorted_list) - 1)] == wanted


def _search(phrases, slack: int):
    """For index shards: (shard, row, item, begin, end), the words that windows of an item cover in a document."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: Phrases = phrases.value
        for row in (x for batch in batches for x in batch.to_pylist()):
            terms = np.frombuffer(row["terms"], np.uint64)
            ends = np.cumsum(unpack(row["counts"], np.int32), dtype=np.int64)
            places = np.cumsum(unpack(row["positions"], np.int32), dtype=np.int32)
            if not len(terms) or not len(wanted.terms):
                continue
            at = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
            there = terms[at] == wanted.terms
            begins = np.where(at > 0, ends[at - 1], 0)
            frequency = np.where(there, ends[at] - begins, 0)
            n_words = np.frombuffer(row["n_words"], np.int64)
            doc_ends = np.cumsum(n_words + 1)
            found = []
            for window, items in zip(wanted.windows, wanted.items):
                counts = frequency[window]
                if not counts.all():
                    continue
                order = np.argsort(counts, kind="stable")
                start = None
                for k in order.tolist():
                    term = window[k]
                    own = places[begins[term] : begins[term] + frequency[term]]
                    start = own - k if start is None else start[_nearest(own, start + k, slack)]
                    if not len(start):
                        break
                if len(start):
                    doc = np.searchsorted(doc_ends, np.maximum(start, 0), "right")
                    begin = start - (doc_ends[doc] - n_words[doc] - 1)
                    end = begin + len(window)
                    inside = (begin >= -slack) & (end <= n_words[doc] + slack)
                    span = np.stack([doc, np.maximum(begin, 0), np.minimum(end, n_words[doc])])[:, inside]
                    found += [np.vstack([span, np.full(span.shape[1], item)]) for item in items]
            if found:
                doc, begin, end, item = np.concatenate(found, axis=1)
                order = np.lexsort((end, begin, item, doc))
                doc, begin, end, item = doc[order], begin[order], end[order], item[order]
                # Windows of one item that overlap or touch become one span.
                fresh = np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > end[:-1]))
                first = np.flatnonzero(fresh)
                yield pa.RecordBatch.from_pydict(
                    {"shard": np.full(len(first), row["shard"]), "row": doc[first], "item": item[first]}
                    | {"begin": begin[first], "end": np.maximum.reduceat(end, first)}
                )

    return search


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (x for batch in batches for x in batch.to_pylist()):
        n_words = np.frombuffer(row["n_words"], np.int64)
        doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["doc_nulls"], bool))
        yield pa.RecordBatch.from_pydict(
            {"shard": np.full(len(n_words), row["shard"]), "row": np.arange(len(n_words)), "doc_id": doc_ids, "n_words": n_words}
        )


def indexed_documents(index: DataFrame) -> DataFrame:
    """(shard, row, doc_id, n_words) of every indexed document."""
    return index.select("shard", "doc_ids", "doc_nulls", "n_words").mapInArrow(_documents, "shard long, row long, doc_id long, n_words long")


def find_phrases(index: DataFrame, items: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """(shard, row, item_id, begin, end): the words of indexed documents that windows of an item cover.

    A window is `width` consecutive words of an item, or all of a shorter one. `slack` above 0 finds near
    matches as well: each word may then stand that many words off its place. `items` has item_id and text. They are
    searched in blocks of bounded size, each against all shards, so any number of items works.
    """
    spark = index.sparkSession
    columns = ["shard", "n_words", "terms", "counts", "positions"]
    path, block, size, written = new_run_folder(spark, "phrases"), [], 0, 0

    def searched() -> None:
        phrases = spark.sparkContext.broadcast(Phrases([x.text for x in block], width))
        names = small_table(spark, [(k, x.item_id) for k, x in enumerate(block)], item=pa.int64(), item_id=pa.string())
        hits = index.select(*columns).mapInArrow(_search(phrases, slack), "shard long, row long, item long, begin long, end long")
        hits.join(F.broadcast(names), "item").drop("item").write.mode("append").parquet(path)
        phrases.unpersist()

    for item in items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        block.append(item)
        size += len(item.text or "")
        if size >= SEARCHED_AT_ONCE:
            searched()
            block, size, written = [], 0, written + 1
    if block or not written:
        searched()
    return spark.read.schema("shard long, row long, begin long, end long, item_id string").parquet(path)


def contamination(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, spans): what each document shares with the items.

    `n_hit` counts the words inside any occurrence of an item's window, `item_ids` are the sorted texts of
    those items' ids, and `spans` the (begin, end) word ranges. One row comes back for each input row, also
    where doc_id is null or repeats. Null and blank texts have no words and are clean. An item without item_id
    counts for hits but is not named; items that share an id count as one. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "index")
    build_index(docs, path)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    hits = find_phrases(index, items, width).groupBy("shard", "row").agg(
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        start,
        lambda acc, x: F.struct(
            F.greatest(acc["reach"], x["end"]).alias("reach"),
            (acc["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(acc["reach"], x["begin"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    hits = hits.withColumn("n_hit", covered)
    none = F.array().cast("array<string>")
    return (
        indexed_documents(index)
        .join(hits, ["shard", "row"], "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"), "spans")
    )
