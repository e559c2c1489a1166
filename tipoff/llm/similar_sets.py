"""Exact Jaccard join of documents on word shingles, through parity sketches.

Every shingle's hash is XORed into one slot of its document's sketch. A shingle that only one of
two documents has changes at most one slot, so the number of slots in which two sketches differ is
a lower bound of their sets' symmetric difference. That bound is used twice:

* To find candidates. Documents fall into size bands. Two sets of `a` and `b` shingles with
  similarity `t` or more differ in at most d = (a + b)(1 - t)/(1 + t) shingles, so of any d + 1
  slots at least one is equal. Each document publishes its first d + 1 filled slots (for the larger
  partner's band, too), and documents are joined on equal slots.
* To drop candidates. A one-bit-a-slot sketch of two to four bits a shingle rules out nearly all
  pairs that do not link before any set is compared.

What remains is compared shingle by shingle. No link is lost: where many documents share a slot,
they are first linked to the one with the smallest id, then to others in turn as long as that connects
many, and after that only documents outside the slot's largest component are compared with all others,
in blocks. A block gives fewer links than it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tipoff.llm.components import connected_components
from tipoff.llm.packed import bucket_count, deal, pack, runs, unpack, unpack_all
from tipoff.llm.words import chunks, mix, segment, shingle_sets
from tipoff.session import checkpointed, ship_package, temporary_table

#: Size bands grow by this factor.
BAND_GROWTH = 1.5
#: Documents that share a slot are paired at once up to this number, and compared in blocks beyond it.
PAIRED_AT_ONCE = 8
#: Stands for a bucket on rows that no task has to gather: slots that many documents of one task share.
KEPT_HERE = -1
#: Shingles of the documents on each side of a block.
BLOCK_SHINGLES = 2_000_000
#: Slots that are held in a task before they are sent.
HELD_SLOTS = 1_500_000

_SCAN = (
    "doc_id long, n_shingles long, key_a long, key_b long, sketch binary, "
    "bucket int, slots binary, owners binary"
)


def _edges(limit: int) -> np.ndarray:
    """The bands' smallest sizes, up to the first beyond `limit`."""
    out = [1]
    while out[-1] <= limit:
        out.append(max(out[-1] + 1, int(np.ceil(out[-1] * BAND_GROWTH))))
    return np.array(out + [int(out[-1] * BAND_GROWTH) + 1])


def _filled_slots(hashes: np.ndarray, rows: np.ndarray, slots: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, slot number, XOR of the hashes in the slot) of each slot that holds a shingle."""
    order = mix(hashes + np.uint64(seed))
    slot = ((order >> np.uint64(32)) * slots[rows].astype(np.uint64)) >> np.uint64(32)
    place = rows.astype(np.uint64) << np.uint64(32) | slot
    at = np.argsort(place, kind="stable")
    place = place[at]
    starts, _ = runs(place)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    values = np.bitwise_xor.reduceat(mix(order[at]), starts)
    return (place[starts] >> np.uint64(32)).astype(np.int64), place[starts] & np.uint64(0xFFFFFFFF), values


def published_slots(hashes: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of the sketch slots by which documents with these shingle sets are joined."""
    sizes = np.diff(first)
    edges = _edges(int(sizes.max(initial=1)) * 100 // percent + 1)
    all_rows = np.repeat(np.arange(len(sizes)), sizes)
    out_hash, out_row = [], []
    for up in (0, 1):  # the document's own band, and the next one, which a larger partner may be in
        band = np.searchsorted(edges, np.maximum(sizes, 1), "right") - 1 + up
        low, top = edges[band], edges[np.minimum(band + 1, len(edges) - 1)] - 1
        largest = sizes * 100 // percent
        wanted = (sizes > 0) & (largest >= low)
        differ = (sizes + np.minimum(top, largest)) * (100 - percent) // (100 + percent)
        most = 2 * top * (100 - percent) // (100 + percent)
        slots = most + most // 20 + 2
        for seed in range(8):  # again for documents with too few filled slots; their partners have too few as well
            if not wanted.any():
                break
            keep = wanted[all_rows]
            row, slot, value = _filled_slots(hashes[keep], all_rows[keep], slots, seed)
            starts, lengths = runs(row)
            rank = np.arange(len(row)) - np.repeat(starts, lengths)
            sent = rank <= differ[row]
            tag = mix((slot << np.uint64(32)) + (band[row] * 8 + seed).astype(np.uint64))
            out_hash.append(mix(value ^ tag)[sent])
            out_row.append(row[sent])
            filled = np.zeros(len(sizes), np.int64)
            filled[row[starts]] = lengths
            wanted = wanted & (filled <= differ)
        rest = np.flatnonzero(wanted)
        out_hash.append(mix(band[rest].astype(np.uint64)))  # these few are compared with each other
        out_row.append(rest)
    return np.concatenate(out_hash), np.concatenate(out_row)


def bit_sketches(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """For each set, the parity of the number of shingles in each of 2 to 4 bits a shingle (64 at least)."""
    sizes = np.diff(first)
    bits = 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * sizes, 1))).astype(np.int64))
    ends = np.cumsum(bits)
    where = np.repeat(ends - bits, sizes) + (hashes & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    packed = np.packbits((np.bincount(where, minlength=int(bits.sum())) & 1).astype(np.uint8), bitorder="little")
    return [packed[e // 8 - b // 8 : e // 8].tobytes() for e, b in zip(ends.tolist(), bits.tolist())]


def _folded(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of `size` 64-bit words that the same set has."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _scan(percent: int, width: int, buckets: int):
    """Reads texts; gives a row for each document, and rows of packed slots for each bucket."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64())]
            + [("sketch", pa.binary()), ("bucket", pa.int32()), ("slots", pa.binary()), ("owners", pa.binary())]
        )
        seen: set[tuple[int, int]] = set()
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def sent() -> pa.RecordBatch:
            hashes, owners = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.lexsort((owners, hashes))
            hashes, owners = hashes[order], owners[order]
            starts, lengths = runs(hashes)
            many = np.repeat(lengths > PAIRED_AT_ONCE, lengths)
            few = ~many | (np.arange(len(hashes)) - np.repeat(starts, lengths) <= PAIRED_AT_ONCE)
            parts = [(b, pack(s.astype(np.uint32)), pack(o)) for b, s, (o,) in deal(hashes[few], [owners[few]], buckets)]
            if many.any():  # stay here, but for the first few, which tell the bucket that there are many
                bucket = ((hashes[many] >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                parts.append((KEPT_HERE, pack(bucket << np.uint64(32) | hashes[many] & np.uint64(0xFFFFFFFF)), pack(owners[many])))
            none = [None] * len(parts)
            return pa.RecordBatch.from_pydict(
                {"doc_id": none, "n_shingles": none, "key_a": none, "key_b": none, "sketch": none}
                | {name: [part[i] for part in parts] for i, name in enumerate(("bucket", "slots", "owners"))},
                schema=schema,
            )

        for batch in chunks(batches):
            ids = batch.column(0)
            hashes, first = shingle_sets(segment(batch.column(1), lower=True), width)
            sizes = np.diff(first)
            sums = np.zeros((2, len(hashes) + 1), np.uint64)
            np.cumsum(mix(hashes), out=sums[0, 1:])
            np.cumsum(mix(hashes ^ np.uint64(0x5555555555555555)), out=sums[1, 1:])
            keys = (sums[:, first[1:]] - sums[:, first[:-1]]).view(np.int64)
            none = [None] * len(ids)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": ids, "n_shingles": sizes, "key_a": keys[0], "key_b": keys[1], "sketch": bit_sketches(hashes, first)}
                | {"bucket": none, "slots": none, "owners": none},
                schema=schema,
            )
            fresh = np.array(ids.is_valid()) & (sizes > 0)
            for i in np.flatnonzero(fresh):  # one of each text is enough
                key = (int(keys[0, i]), int(keys[1, i]))
                fresh[i] = key not in seen
                seen.add(key)
            slots, rows = published_slots(hashes, first, percent)
            kept = fresh[rows]
            held.append((slots[kept], ids.fill_null(0).to_numpy()[rows[kept]]))
            if sum(len(x) for x, _ in held) >= HELD_SLOTS:
                yield sent()
        if held:
            yield sent()

    return scan


def _pair_up(table: pa.Table) -> pa.Table:
    """Candidate pairs (a, b) of a bucket. Slots of many documents give pairs with the smallest id, under a `slot`."""
    slots = unpack_all(table["slots"].to_pylist(), np.uint32)
    owners = unpack_all(table["owners"].to_pylist(), np.int64)
    order = np.lexsort((owners, slots))
    slots, owners = slots[order], owners[order]
    starts, lengths = runs(slots)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in range(2, PAIRED_AT_ONCE + 1):
        at = starts[lengths == n]
        for i in range(n) if len(at) else ():
            for j in range(i + 1, n):
                a.append(owners[at + i])
                b.append(owners[at + j])
    few = sum(map(len, a))
    many = lengths > PAIRED_AT_ONCE
    inside = np.repeat(many, lengths)
    a.append(np.repeat(owners[starts[many]], lengths[many]))
    b.append(owners[inside])
    bucket = table["bucket"][0].as_py() if len(table) else 0
    slot = (np.int64(bucket) << np.int64(32)) | slots[inside].astype(np.int64)
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "slot": pa.concat_arrays([pa.nulls(few, pa.int64()), pa.array(slot, pa.int64())])})


def _kept_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As `_pair_up`, for slots that many documents of one task share: pairs with the smallest id of these."""
    for batch in batches:
        for slots, owners in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            slots, owners = unpack(slots, np.int64), unpack(owners, np.int64)
            starts, lengths = runs(slots)
            yield pa.RecordBatch.from_pydict({"a": np.repeat(owners[starts], lengths), "b": owners, "slot": slots})


def _may_link(percent: int):
    """Keeps pairs whose sizes and sketches allow a link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            keep = []
            for m, n, x, y in zip(cols["n_a"], cols["n_b"], cols["sketch_a"], cols["sketch_b"]):
                if ok := 100 * min(m, n) >= percent * max(m, n):
                    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    size = min(len(x), len(y))
                    ok = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum() * (100 + percent) <= (m + n) * (100 - percent)
                keep.append(bool(ok))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return check


def _shingles_of(width: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            hashes, first = shingle_sets(segment(batch.column(1), lower=True), width)
            sets = [hashes[x:y].tobytes() for x, y in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "shingles": pa.array(sets, pa.binary())})

    return shingles


def _linked(percent: int):
    """Keeps pairs whose shingle sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return check


def _verified(docs: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs of documents that link, by their whole shingle sets."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(checkpointed(named, "candidates"), "doc_id", "left_semi")
    with temporary_table(texts.mapInArrow(_shingles_of(width), "doc_id long, shingles binary"), "shingles") as sets:
        one, other = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = pairs.join(one, "a").join(other, "b").select("a", "b", "set_a", "set_b")
        return checkpointed(both.mapInArrow(_linked(percent), "a long, b long"), "linked")


def _may_link_in_block(percent: int):
    """The documents (slot, node) of one block that may link with one of another component, by their sketches."""

    def check(table: pa.Table) -> pa.Table:
        sketches = [np.frombuffer(x, np.uint64) for x in table["sketch"].to_pylist()]
        narrow = min(map(len, sketches))
        bits = np.stack([_folded(x, narrow) for x in sketches])
        component, size = table["component"].to_numpy(), table["n_shingles"].to_numpy()
        found = np.zeros(len(size), bool)
        for i in np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False)).tolist():
            others = np.flatnonzero((component != component[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            others = others[apart * (100 + percent) <= (size[others] + size[i]) * (100 - percent)]
            found[others] = True
            found[i] |= len(others) > 0
        return table.select(["slot", "node"]).filter(pa.array(found))

    return check


def _link_block(percent: int):
    """Links (a, b) between documents of different components in one block, as few as connect all that are similar.

    Documents that a link of this block has already connected are not compared again, so a block gives fewer links than it has
    documents.
    """

    def link(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        size, node, root = np.array([len(x) for x in sets]), table["node"].to_numpy(), table["component"].to_numpy().copy()
        # Set by set: counting the bits of a whole block at once takes several times the block's memory.
        sketches = [np.frombuffer(bit_sketches(x, np.array([0, len(x)]))[0], np.uint64) for x in sets]
        narrow = min(map(len, sketches))
        bits = np.stack([_folded(x, narrow) for x in sketches])
        a, b = [], []
        for i in np.flatnonzero(table["asks"].to_numpy(zero_copy_only=False)).tolist():
            others = np.flatnonzero((root != root[i]) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
            apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
            for j in others[apart * (100 + percent) <= (size[others] + size[i]) * (100 - percent)].tolist():
                if root[j] != root[i]:
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[j] - both):
                        a.append(node[i])
                        b.append(node[j])
                        root[root == root[j]] = root[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def _still_apart(members: DataFrame, components: DataFrame) -> DataFrame:
    """(slot, node, component, n_shingles) of slots with documents in different components."""
    now = members.join(components, "node", "left").select("slot", "node", F.coalesce("component", "node").alias("component"), "n_shingles")
    slots = (
        now.groupBy("slot")
        .agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"), F.bit_xor(F.xxhash64("node")).alias("who"))
        .where("low != high")
        .groupBy("size", "who")  # the same documents often share several slots
        .agg(F.min("slot").alias("slot"))
    )
    return checkpointed(now.join(slots.select("slot"), "slot"), "apart")


def _blocks(apart: DataFrame, held: DataFrame) -> GroupedData:
    """The comparisons that are left in each slot, by block (slot, i, j), with what `held` has of each node.

    The largest component of a slot is done with itself, so only the other documents ask, and all answer. Both sides are cut into
    parts by the size of their shingle sets.
    """
    largest = apart.groupBy("slot", "component").count().groupBy("slot").agg(F.max_by("component", F.struct("count", "component")).alias("component"))
    asking = apart.join(largest, ["slot", "component"], "left_anti")
    parts = lambda name: F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.lit(1)).cast("int").alias(name)
    slots = asking.groupBy("slot").agg(parts("rows")).join(apart.groupBy("slot").agg(parts("columns")), "slot")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    kept = ["slot", "node", "component", "n_shingles"]
    asks = asking.join(slots, "slot").select(*kept, own("rows").alias("i"), every("columns").alias("j"), F.lit(True).alias("asks"))
    answers = apart.join(slots, "slot").select(*kept, every("rows").alias("i"), own("columns").alias("j"), F.lit(False).alias("asks"))
    return asks.union(answers).join(held, "node").groupBy("slot", "i", "j")


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id): the documents connected by similar word shingles.

    Two documents link when their sets of distinct `width`-word shingles (A-Z lower-cased, words
    between ASCII white space) have a Jaccard similarity of `percent` % or more; a shorter text is
    one shingle. `component_id` is the smallest doc_id reachable by links.

    One row comes back for each input row. Null and blank texts have no shingles and link with
    nothing. A row without doc_id joins the component of its exact copies, or has none. Rows that
    repeat a doc_id are judged by their own texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scan = docs.select("doc_id", "text").mapInArrow(_scan(percent, width, bucket_count(spark)), _SCAN)
    with temporary_table(scan, "sketches") as scan:
        # Exact copies share one node, named by the smallest id among them.
        rows = scan.where("bucket is null")
        keys = ["n_shingles", "key_a", "key_b"]
        texts = rows.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("node"))
        nodes = rows.join(texts, keys, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"), "sketch")
        nodes = checkpointed(nodes, "nodes")

        pairs = "a long, b long, slot long"
        kept = scan.where(F.col("bucket") == KEPT_HERE).select("slots", "owners").mapInArrow(_kept_pairs, pairs)
        found = scan.where("bucket >= 0").select("bucket", "slots", "owners").groupBy("bucket").applyInArrow(_pair_up, pairs)
        found = checkpointed(found.union(kept), "pairs")

    named = nodes.where("n_shingles > 0 and doc_id is not null")
    one = named.select(F.col("doc_id").alias("x"), F.col("node").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"))
    other = named.select(F.col("doc_id").alias("y"), F.col("node").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"))
    pairs = found.select(F.col("a").alias("x"), F.col("b").alias("y")).where("x != y").distinct()
    pairs = pairs.join(one, "x").join(other, "y").where("a != b")
    pairs = pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_may_link(percent), "a long, b long")
    pairs = checkpointed(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "candidates")
    links = _verified(docs, pairs, percent, width)
    components = checkpointed(connected_components(links), "components")

    # Slots of many documents: only what is still apart has to be compared.
    sketches = checkpointed(named.groupBy("node").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "sketches")
    members = found.where("slot is not null").select("slot", F.col("b").alias("doc_id")).distinct()
    members = members.join(named.select("doc_id", "node"), "doc_id").select("slot", "node").distinct()
    members = checkpointed(members.join(sketches.select("node", "n_shingles"), "node"), "slots")
    apart, turn, progress = _still_apart(members, components), 0, True
    while progress and not apart.isEmpty():  # one document of each slot against all others, as long as that connects many
        one = apart.groupBy("slot").agg(F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn))).alias("one"))
        pairs = apart.join(one, "slot").where("component != one.component").select(F.col("one.node").alias("a"), F.col("node").alias("b")).distinct()
        for x in "ab":
            pairs = pairs.join(sketches.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")), x)
        pairs = pairs.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(_may_link(percent), "a long, b long")
        more = _verified(docs, checkpointed(pairs, "candidates"), percent, width)
        turn, progress = turn + 1, 10 * more.count() > apart.select("node").distinct().count()
        links = links.union(more)
        components = checkpointed(connected_components(links), "components")
        apart = _still_apart(members, components)
    if not apart.isEmpty():
        near = _blocks(apart, sketches.select("node", "sketch")).applyInArrow(_may_link_in_block(percent), "slot long, node long")
        near = checkpointed(near.distinct(), "near").join(sketches.select("node", "n_shingles"), "node")
        apart = _still_apart(near, components)
        texts = docs.select("doc_id", "text").join(checkpointed(apart.select(F.col("node").alias("doc_id")).distinct(), "candidates"), "doc_id", "left_semi")
        with temporary_table(texts.mapInArrow(_shingles_of(width), "doc_id long, shingles binary"), "shingles") as sets:
            more = _blocks(apart, sets.withColumnRenamed("doc_id", "node")).applyInArrow(_link_block(percent), "a long, b long")
            more = checkpointed(more, "linked")
        components = checkpointed(connected_components(links.union(more)), "components")
    return nodes.join(components, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
