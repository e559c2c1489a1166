"""Removal of long passages that repeat across documents, found through difference-cover anchors.

Hashing every window of a corpus is costly. Instead, short windows (anchors) are hashed only where
they start at positions that a difference cover holds, modulo its period. For any two positions, some
shift below the period brings both onto the cover. So wherever two documents share a long
window, they share an anchor inside it, at the same place in both.

1. Anchors are shuffled by hash; those in two or more documents are hits.
2. Each hit is extended to all long windows that contain it. These are shuffled by hash, and a window
   that a document with a smaller id has as well is marked. Bits of a second hash go with it, so that
   different windows do not match by chance even in very large corpora.
3. The words that marked windows cover are cut out.

A passage that very many documents share is reduced within each task first: a task settles what it sees
twice itself and sends one document's anchors or windows on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.packed import bucket_count, deal, pack, runs, unpack, unpack_all
from tipoff.llm.words import chunks, mix, segment, window_hashes, windows_within
from tipoff.session import ship_package

#: A perfect difference set: every shift modulo the period is the difference of two of its members.
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)
#: Buckets for each shuffle partition. Every bucket of hashes has rows for most buckets of documents, so there are few.
BUCKETS_PER_PARTITION = 2
#: Anchors or windows held in a task before they are sent.
HELD = 2_000_000

_PACKED = "bucket int, hashes binary, docs binary, places binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())])


def _rows(parts: list[tuple[int, bytes | None, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Packed rows of (bucket, packed hashes, documents, places)."""
    return pa.RecordBatch.from_pydict(
        {"bucket": [b for b, *_ in parts], "hashes": [h for _, h, _, _ in parts]}
        | {"docs": [pack(d) for *_, d, _ in parts], "places": [pack(p) for *_, p in parts]},
        schema=_ARROW,
    )


def _settled(hashes: np.ndarray, docs: np.ndarray, places: np.ndarray, owner_keeps: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted order; which of it are hits; which must be compared with other tasks'.

    A hash's owner is its smallest document here. What other documents have is a hit. What the owner has is one
    as well unless `owner_keeps`. Only the owner's entries go on.
    """
    order = np.lexsort((docs, hashes))
    hashes, docs = hashes[order], docs[order]
    starts, lengths = runs(hashes)
    owned = docs == np.repeat(docs[starts], lengths)
    if owner_keeps:
        return order, ~owned, owned
    shared = np.repeat(np.logical_or.reduceat(~owned, starts), lengths) if len(starts) else owned
    return order, shared, owned


def _hits_by_document(docs: np.ndarray, places: np.ndarray, buckets: int) -> list[tuple[int, None, np.ndarray, np.ndarray]]:
    """Hits go to their documents' buckets, half as many as those of hashes and numbered after them."""
    return [(buckets + b, None, d, p) for b, _, (d, p) in deal(mix(docs.view(np.uint64)), [docs, places], max(1, buckets // 2))]


def _packed_hashes(hashes: np.ndarray, checks: list[np.ndarray]) -> bytes:
    """The low 48 bits of each hash, and 16 more of its check, if there is one."""
    if not checks:
        return pack(hashes)[: 6 * len(hashes)]
    return pack(hashes & np.uint64((1 << 48) - 1) | checks[0] << np.uint64(48))


def _sent(held: list[tuple[np.ndarray, ...]], buckets: int, owner_keeps: bool) -> pa.RecordBatch:
    """Packed rows of what a task holds: hashes, documents, places and, for windows, the second hashes that check them."""
    hashes, docs, places, *checks = (np.concatenate(x) for x in zip(*held))
    held.clear()
    order, hits, onward = _settled(hashes, docs, places, owner_keeps)
    own, hit = order[onward], order[hits]
    parts = [(b, _packed_hashes(h, c), d, p) for b, h, (d, p, *c) in deal(hashes[own], [x[own] for x in (docs, places, *checks)], buckets)]
    return _rows(parts + _hits_by_document(docs[hit], places[hit], buckets))


def _anchors(window: int, buckets: int):
    """Packed anchors of every text."""
    width = window - PERIOD + 1
    on_cover = np.isin(np.arange(PERIOD), COVER)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in chunks(batches):
            words = segment(batch.column(1))
            at = windows_within(words.first, width)
            row = np.repeat(np.arange(len(batch)), np.maximum(words.counts - width + 1, 0))
            place = at - words.first[row]
            some = on_cover[place % PERIOD] & (words.counts[row] >= window)
            at, row, place = at[some], row[some], place[some]
            if len(at):
                held.append((window_hashes(words.hash, width)[at], batch.column(0).to_numpy()[row], place.astype(np.int32)))
            if sum(len(x) for x, _, _ in held) >= HELD:
                yield _sent(held, buckets, False)
        if held:
            yield _sent(held, buckets, False)

    return scan


def _compare(buckets: int, owner_keeps: bool):
    """Settles a bucket of hashes; hits found before pass through."""
    width = 8 if owner_keeps else 6  # windows are checked, anchors are not

    def compare(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket >= buckets:
            docs, places = unpack_all(table["docs"].to_pylist(), np.int64), unpack_all(table["places"].to_pylist(), np.int32)
            return pa.Table.from_batches([_rows([(bucket, None, docs, places)])])
        planes = [np.frombuffer(x, np.uint8).reshape(width, -1) for x in table["hashes"].to_pylist()]
        hashes = unpack(np.concatenate([np.concatenate(planes, axis=1), np.zeros((8 - width, sum(x.shape[1] for x in planes)), np.uint8)]).tobytes(), np.uint64)
        docs, places = unpack_all(table["docs"].to_pylist(), np.int64), unpack_all(table["places"].to_pylist(), np.int32)
        order, hits, _ = _settled(hashes, docs, places, owner_keeps)
        hit = order[hits]
        return pa.Table.from_batches([_rows(_hits_by_document(docs[hit], places[hit], buckets))])

    return compare


def _by_document(table: pa.Table) -> pa.Table:
    """One row for each document of a bucket, with its places in order."""
    docs, places = unpack_all(table["docs"].to_pylist(), np.int64), unpack_all(table["places"].to_pylist(), np.int32)
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    starts, lengths = runs(docs)
    blobs = [np.unique(places[a : a + n]).tobytes() for a, n in zip(starts.tolist(), lengths.tolist())]
    return pa.table({"doc_id": pa.array(docs[starts], pa.int64()), "places": pa.array(blobs, pa.binary())})


def _hits(packed: DataFrame, buckets: int, owner_keeps: bool) -> DataFrame:
    """(doc_id, places) of all hits among packed anchors or windows."""
    found = packed.groupBy("bucket").applyInArrow(_compare(buckets, owner_keeps), _PACKED)
    return found.groupBy("bucket").applyInArrow(_by_document, "doc_id long, places binary")


def _windows_around(window: int, buckets: int):
    """Packed long windows that contain one of a text's anchors."""
    width = window - PERIOD + 1

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for batch in chunks(batches):
            words = segment(batch.column(1))
            near = np.zeros(len(words.hash) + window + 1, np.int32)  # +1 where windows around an anchor begin, -1 after
            for row, blob in enumerate(batch.column(2)):
                anchors, first = np.frombuffer(blob.as_buffer(), np.int32), words.first[row]
                np.add.at(near, first + np.maximum(anchors - (window - width), 0), 1)
                np.add.at(near, first + anchors + 1, -1)
            at = windows_within(words.first, window)
            at = at[np.cumsum(near)[at] > 0]
            row = np.searchsorted(words.first, at, "right") - 1
            if len(at):
                check = window_hashes(mix(words.hash), window)[at]
                held.append((window_hashes(words.hash, window)[at], batch.column(0).to_numpy()[row], (at - words.first[row]).astype(np.int32), check))
            if sum(len(x[0]) for x in held) >= HELD:
                yield _sent(held, buckets, True)
        if held:
            yield _sent(held, buckets, True)

    return scan


def _cut(window: int):
    """For texts with the places of marked windows, what is left of their words."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n_words, n_removed, kept = [], [], []
            for text, blob in zip(batch.column(1), batch.column(2)):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                n_words.append(len(words))
                if blob.is_valid:
                    places = np.frombuffer(blob.as_buffer(), np.int32)
                    edges = np.zeros(len(words) + 1, np.int32)
                    np.add.at(edges, np.minimum(places, len(words)), 1)
                    np.add.at(edges, np.minimum(places + window, len(words)), -1)
                    left = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
                    words = [words[i] for i in left.tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], schema=schema
            )

    return cut


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): documents without the passages that an earlier document has.

    A window is `window` consecutive words (between ASCII white space) of one document. Every word is removed that a
    window covers whose words also stand in a document with a smaller doc_id. `kept` has the other words, joined by
    single spaces. Null texts have no words and give an empty text. A row without doc_id is neither cut nor
    compared. Rows that repeat a doc_id should repeat its text as well: they are never compared with each
    other, and what is found in one is cut from all. Other columns are ignored.
    """
    if window < PERIOD:
        raise ValueError(f"window must be {PERIOD} words or more")
    spark = docs.sparkSession
    ship_package(spark)
    buckets = bucket_count(spark, BUCKETS_PER_PARTITION)
    named = docs.select("doc_id", "text").where("doc_id is not null")
    shared = _hits(named.mapInArrow(_anchors(window, buckets), _PACKED), buckets, False)
    around = named.join(shared, "doc_id").select("doc_id", "text", "places").mapInArrow(_windows_around(window, buckets), _PACKED)
    marked = _hits(around, buckets, True)
    return (
        docs.select("doc_id", "text")
        .join(marked, "doc_id", "left")
        .select("doc_id", "text", "places")
        .mapInArrow(_cut(window), "doc_id long, n_words long, n_removed long, kept string")
    )
