"""The trie of all conversations' prefixes: how many conversations share their first turns, and what storing those once saves.

Conversations are sorted by their turns and dealt to shards in that order, so a shard holds neighbouring branches, and a prefix that
very many conversations share is spread over several shards. Each shard numbers its different turns and packs its trie into a double
array: from state s, turn t leads to state BASE[s] + t if CHECK of that is s. Walking the conversations through it gives the nodes.

Only nodes on a shard's first and last path can continue in the next shard. Their partial sums are merged over all shards. What lies
below such a node is a range of the sorted conversations, so its total is the difference of two running sums over the merged nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.packed import runs
from tipoff.session import checkpointed, ship_package

#: Free places tried for a node with several children before its children go to the end of the array.
TRIES = 16
#: Bytes that stand for a turn.
KEY = 16

_FREE = -1
_NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends array<long>, "
    "node binary, parent binary, size long, shard int, first_row long, last_row long"
)


class DoubleArray:
    """A trie over small whole numbers in two arrays. State 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, _FREE, np.int64)
        self.check[0], self.used = 0, 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, _FREE, np.int64)])
        self.used = max(self.used, size)

    def add_children(self, states: np.ndarray, symbols: np.ndarray) -> None:
        """Add the different (state, symbol) pairs, sorted, of states that have no children yet."""
        starts, counts = runs(states)
        several = counts > 1
        free = np.flatnonzero(self.check[: self.used] == _FREE)
        for begin, count in zip(starts[several].tolist(), counts[several].tolist()):
            own = symbols[begin : begin + count] - symbols[begin]
            for place in free[:TRIES].tolist():
                if place + own[-1] < self.used and (self.check[place + own] == _FREE).all():
                    break
            else:
                place = self.used
                self._grow(place + int(own[-1]) + 1)
            self.base[states[begin]] = place - symbols[begin]
            self.check[place + own] = states[begin]
            if len(free) and self.check[free[0]] != _FREE:
                free = free[1:]
        one = starts[~several]
        free = np.flatnonzero(self.check[: self.used] == _FREE)[: len(one)]
        if len(free) < len(one):
            more = np.arange(self.used, self.used + len(one) - len(free))
            self._grow(self.used + len(more))
            free = np.concatenate([free, more])
        self.base[states[one]] = free - symbols[one]
        self.check[free] = states[one]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """The states that the symbols lead to, -1 where there is none."""
        to = self.base[states] + symbols
        inside = (to > 0) & (to < self.used)
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def _path_keys(path: bytes) -> list[bytes]:
    """A name for each prefix of a path, the empty one first."""
    digest, names = hashlib.blake2b(digest_size=KEY), []
    for at in range(0, len(path) + 1, KEY):
        names.append(digest.digest())
        digest.update(path[at : at + KEY])
    return names


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard. Those on its first and last path are partial and carry a name; their sums leave each other out."""
    batches = [x for x in batches if len(x)]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    conv = table["conv_id"].to_numpy()
    paths = table["path"].chunk(0).cast(pa.large_binary())
    sizes = table["sizes"].chunk(0).flatten().to_numpy()
    offsets = np.frombuffer(paths.buffers()[1], np.int64)[paths.offset : paths.offset + len(paths) + 1]
    length, first = np.diff(offsets) // KEY, (offsets[:-1] - offsets[0]) // KEY
    keys = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), int(length.sum()), [None, paths.buffers()[2] or pa.py_buffer(b"")], offset=int(offsets[0]) // KEY)
    symbols = keys.dictionary_encode().indices.to_numpy().astype(np.int64)

    trie = DoubleArray()
    state = np.zeros(len(conv), np.int64)
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(conv)]), np.array([conv.min()]), np.zeros(1, np.int64))]
    alive = np.arange(len(conv))
    for depth in range(int(length.max())):
        alive = alive[length[alive] > depth]
        turn = symbols[first[alive] + depth]
        # Conversations are sorted, so those of a node are neighbours.
        fresh = np.ones(len(alive), bool)
        fresh[1:] = (state[alive[1:]] != state[alive[:-1]]) | (turn[1:] != turn[:-1])
        fresh = np.flatnonzero(fresh)
        pairs = np.lexsort((turn[fresh], state[alive[fresh]]))
        trie.add_children(state[alive[fresh]][pairs], turn[fresh][pairs])
        state[alive] = trie.step(state[alive], turn)
        counts = np.diff(np.append(fresh, len(alive)))
        levels.append((state[alive[fresh]], alive[fresh], counts, np.minimum.reduceat(conv[alive], fresh), sizes[first[alive[fresh]] + depth]))

    n = trie.used
    count, least, size, row, depths = (np.zeros(n, np.int64) for _ in range(5))
    for depth, (states, rows, counts, ids, sizes_of) in enumerate(levels):
        count[states], least[states], size[states], row[states], depths[states] = counts, ids, sizes_of, rows, depth
    shared = np.zeros(n, bool)
    borders = {}
    for end in (0, len(conv) - 1):
        at = 0
        names = _path_keys(paths[end].as_py())
        for depth, name in enumerate(names):
            if depth:
                at = int(trie.step(np.array([at]), symbols[first[end] + depth - 1 : first[end] + depth])[0])
            shared[at], borders[at] = True, (name, names[depth - 1] if depth else None)
    children, leaves, saved = (np.zeros(n, np.int64) for _ in range(3))
    for states, *_ in reversed(levels):
        own = states[~shared[states]]
        leaves[own] += children[own] == 0
        saved[own] += (count[own] - 1) * size[own]
        parents = trie.check[own]
        for total, part in ((children, np.ones(len(own), np.int64)), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, parents, part)

    states = np.concatenate([x for x, *_ in levels])
    order = np.argsort(state, kind="stable")  # by the node where each conversation ends
    begin, end = np.searchsorted(state[order], states), np.searchsorted(state[order], states, "right")
    ends = [conv[order[a:b]] for a, b in zip(begin.tolist(), end.tolist())]
    named = [borders.get(s, (None, None)) for s in states.tolist()]
    above = trie.check[states]
    hanging = shared[above] & ~shared[states]  # below a node whose smallest conversation is not yet known
    parent = [borders[a][0] if h else own[1] for a, h, own in zip(above.tolist(), hanging.tolist(), named)]
    yield pa.RecordBatch.from_pydict(
        {"conv_id": least[states], "depth": depths[states], "parent_conv_id": pa.array(least[above], mask=shared[above])}
        | {"n_convs": count[states], "n_children": children[states], "n_leaves": leaves[states], "saved": saved[states]}
        | {"ends": pa.array(ends, pa.list_(pa.int64())), "node": pa.array([x for x, _ in named], pa.binary()), "parent": pa.array(parent, pa.binary())}
        | {"size": size[states], "shard": np.full(len(states), TaskContext.get().partitionId(), np.int32)}
        | {"first_row": row[states], "last_row": row[states] + count[states] - 1}
    )


def _merged(parts: DataFrame) -> DataFrame:
    """The nodes on shards' borders with their sums over all shards."""
    place = lambda row: F.struct("shard", row)
    nodes = parts.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("size").alias("size"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
        F.min(place("first_row")).alias("first"), F.max(place("last_row")).alias("last"),
    )
    nodes = checkpointed(nodes, "border-nodes")
    below = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    nodes = nodes.withColumns({"n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"), "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("size")})
    nodes = checkpointed(nodes, "border-nodes")
    # A node comes before all nodes below it, and these end with its last conversation.
    opening = nodes.select("node", F.lit(-1).alias("sign"), F.col("first.shard").alias("shard"), F.col("first.first_row").alias("row"), "depth", "n_leaves", "saved")
    closing = nodes.select("node", F.lit(1).alias("sign"), F.col("last.shard").alias("shard"), F.col("last.last_row").alias("row"), F.lit(1 << 60).alias("depth"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved"))
    sums = ["n_leaves", "saved"]
    events = opening.union(closing)
    shards = events.groupBy("shard").agg(*(F.sum(x).alias(x) for x in sums))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    shards = shards.select("shard", *(F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in sums))
    so_far = Window.partitionBy("shard").orderBy("row", "depth").rowsBetween(Window.unboundedPreceding, -1)
    events = events.select("node", "sign", "shard", *(F.coalesce(F.sum(x).over(so_far), F.lit(0)).alias(x) for x in sums)).join(shards, "shard")
    totals = events.groupBy("node").agg(*(F.sum(F.col("sign") * (F.col(x) + F.col(f"{x}_before"))).alias(x) for x in sums))
    return checkpointed(nodes.drop(*sums).join(totals, "node"), "border-nodes")


class PrefixTrie(NamedTuple):
    """A node is named by its smallest conversation and its depth."""

    nodes: DataFrame  #: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved)
    ends: DataFrame  #: (conv_id, depth, part, ends): conversations that end at a node, ascending within and over parts


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie over the turns (conv_id, turn, role, text) of all conversations.

    Each different sequence of first turns is a node, from the root without turns (depth 0). `n_convs` counts the conversations that
    start with it, `n_leaves` the nodes without children below it (itself included), and `saved` the UTF-8 bytes that are saved when
    this node and all below it store their last text once and not for each conversation.

    Turns are ordered by `turn`, nulls first, and by their contents where it repeats. A null role or text counts as empty. Rows without
    conv_id are ignored. `conversations` (conv_id) may add conversations without turns, which end at the root. Without any
    conversation there is no node. Other columns are ignored. Texts are read once and only 16-byte digests are shuffled; the digests
    of a single conversation must fit in a task.
    """
    ship_package(turns.sparkSession)
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    key = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", key.alias("key"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    told = rows.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    told = told.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"))
    order = ["path", "conv_id"]
    shards = checkpointed(told, "conversations").repartitionByRange(*order).sortWithinPartitions(*order)
    found = checkpointed(shards.mapInArrow(_shard_nodes, _NODES), "nodes")

    border = _merged(found.where("node is not null"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    names = border.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    inner = found.where("node is null and parent is null").select(*columns)
    hanging = found.where("node is null and parent is not null").drop("parent_conv_id").join(names, "parent").select(*columns)
    merged = border.join(names, "parent", "left").select(*columns)
    parts = found.where("size(ends) > 0")
    ends = parts.where("node is null").select("conv_id", "depth", F.lit(0).alias("part"), "ends").union(
        parts.where("node is not null").drop("conv_id").join(border.select("node", "conv_id"), "node").select("conv_id", "depth", "shard", "ends")
    )
    return PrefixTrie(inner.union(hanging).union(merged), ends)


def joined_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256): the digest of each node's ending conversations as decimal numbers with commas between.

    A node's parts are read in order and never held together.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for conv_id, depth, ids in zip(batch["conv_id"].to_pylist(), batch["depth"].to_pylist(), batch["ends"]):
                text = ",".join(map(str, ids.values.to_pylist())).encode()
                if node == (conv_id, depth):
                    digest.update(b"," + text)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256(text)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["conv_id", "depth", "sha256"]) if done else empty
            done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["conv_id", "depth", "sha256"])

    empty = pa.RecordBatch.from_pydict({"conv_id": pa.array([], pa.int64()), "depth": pa.array([], pa.int64()), "sha256": pa.array([], pa.string())})
    return ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part").mapInArrow(digests, "conv_id long, depth long, sha256 string")
