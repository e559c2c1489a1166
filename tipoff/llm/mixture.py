"""Mixing sources to target weights, in blocks of the length of a training context.

Each source's documents, end to end, are cut into blocks of as many words. The mixture is a
sequence of output shards with a fixed number of slots. How many slots of a shard a source gets is drawn from the
multinomial distribution of the targets, given that all draws add up to the source's total. A
source's slots are numbered through all shards; slot k takes block P(k), where P is a pseudorandom
permutation of the source's blocks, and a new one for each pass over them. So every block is
taken equally often, or once more, and the order is random but the same in every run. A source's last slot takes only
the first words of its block, as many as its target still lacks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipoff.llm.words import WORD, chunks, mix, segment, text_bytes
from tipoff.session import checkpointed, numbered_rows, ship_package, small_table

#: Weights of the sources, in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of a block, at most, and slots of an output shard.
BLOCK_WORDS = 2048
SHARD_SLOTS = 1024
#: Groups that a source's documents are numbered in; fixed, so that the numbering never changes.
GROUPS = 1024


def shared_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """`total` shared by weight, none above `most` times its size; what is over goes to the others by weight."""
    targets = [0.0] * len(sizes)
    filled = [i for i, n in enumerate(sizes) if n > 0]
    left = sum(weights[i] for i in filled)
    for i in sorted(filled, key=lambda i: most * sizes[i] / weights[i]):  # those that reach their limit come first
        targets[i] = min(total * weights[i] / left, most * sizes[i])
        total -= targets[i]
        left -= weights[i]
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 .. size - 1, chosen by `key`: four Feistel rounds, repeated while the result is out of range."""
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x = out[todo]
        left, right = x >> np.uint64(half), x & low
        for k in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + k) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) & low)
        out[todo] = left << np.uint64(half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _log_factorials_apart(a: int, b: int) -> float:
    """log(a!) - log(b!), also exact where both are huge and close together."""
    if min(a, b) < 1_000_000:
        return math.lgamma(a + 1) - math.lgamma(b + 1)
    growth = math.log1p((a - b) / b)
    return (a - b) * (math.log(b) - 1) + (a + 0.5) * growth + (1 / a - 1 / b) / 12


def drawn_of_many(total: int, rest: int, count: int, random: np.random.Generator) -> int:
    """How many of `count` draws without replacement hit one of `total` things beside `rest` others, for any numbers.

    Draws with replacement are proposed, and accepted as often as makes the result follow the distribution without it.
    """
    if 2 * count > total + rest:
        return total - drawn_of_many(total, rest, total + rest - count, random)
    if not (total and rest and count):
        return count if total else 0
    likeliest = (count - 1) * total // (total + rest) + 1  # where the two distributions' ratio is greatest
    while True:
        k = int(random.binomial(count, total / (total + rest)))
        if k > total or count - k > rest:
            continue
        left = _log_factorials_apart(total - likeliest, total - k) + _log_factorials_apart(rest - count + likeliest, rest - count + k)
        if math.log(1 - random.random()) <= left + (k - likeliest) * math.log(rest / total):
            return k


def _drawn(totals: np.ndarray, count: int, random: np.random.Generator) -> np.ndarray:
    """How many of each kind `count` draws without replacement give."""
    out, rest = np.zeros_like(totals), int(totals.sum())
    for i, total in enumerate(totals.tolist()):
        rest -= total
        if total + rest < 1_000_000_000:
            out[i] = random.hypergeometric(total, rest, count) if count else 0
        else:  # more than numpy takes
            out[i] = drawn_of_many(total, rest, count, random)
        count -= int(out[i])
    return out


def shard_draw(totals: np.ndarray, shard: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source before a shard, and in it.

    These are multinomial draws for all shards, given their sum. Halving the range of shards again
    and again finds one shard's draws without those of the others.
    """
    before, low, high = np.zeros_like(totals), 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        first = _drawn(totals, min(int(totals.sum()), (middle - low) * SHARD_SLOTS), np.random.default_rng([seed, low, high]))
        if shard < middle:
            totals, high = first, middle
        else:
            before, totals, low = before + first, totals - first, middle
    return before, totals


def _slots(numbers: list[int], blocks: np.ndarray, totals: np.ndarray, lasts: np.ndarray, shards: int, seed: int):
    """For shard numbers, the source and the block of each slot, and how many words it takes at most; `lasts` has that of each source's last slot."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (x for batch in batches for x in batch.column(0).to_pylist()):
            before, counts = shard_draw(totals, shard, shards, seed)
            for k in np.flatnonzero(counts):
                slots = before[k] + np.arange(counts[k])
                for turn in np.unique(slots // blocks[k]).tolist():
                    own = slots[slots // blocks[k] == turn]
                    at = permuted(own % blocks[k], int(blocks[k]), (seed << 40) + (numbers[k] << 8) + turn)
                    yield pa.RecordBatch.from_pydict(
                        {"shard": np.full(len(at), shard), "source_no": np.full(len(at), numbers[k], np.int32)}
                        | {"block": at, "turn": np.full(len(at), turn, np.int32), "most": np.where(own == totals[k] - 1, lasts[k], BLOCK_WORDS)}
                    )

    return fill


def mixture(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """The documents with their sources' targets, and the pieces of them that the mixture takes.

    First table: (row_id, doc_id, source, size, source_size, target), one row for each input row.
    Second: (shard, turn, row_id, doc_id, begin, words): a slot holds `words` words from word `begin` of the document on.

    Sources, in order of their names with null last, weigh 5, 2, 1 and so on again, and share `share` times all
    words. None is taken above `most` times its size. Null and blank texts have no words and are never
    taken. Rows without doc_id and rows that repeat one are documents of their own. An empty table gives
    two empty tables. Sources are listed on the driver, one short row each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    number = F.col("row_id") if "row_id" in docs.columns else F.monotonically_increasing_id()
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select(number.alias("row_id"), "doc_id", "source", size.alias("size")), "sizes")
    names = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r.n for r in names]
    targets = shared_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], share * sum(sizes), most)
    # As few blocks as their greatest length allows, of even length, so that a small source has no short rest.
    lengths = [-(-n // max(1, -(-n // BLOCK_WORDS))) for n in sizes]
    plan = []
    for i, (n, length, target) in enumerate(zip(sizes, lengths, targets)):
        if n:
            turns, rest = divmod(round(target), n)
            blocks, more = -(-n // length), -(-rest // length)
            plan.append((i, blocks, turns * blocks + more, rest - (more - 1) * length if more else length))
    of_source = small_table(
        spark,
        [(r.source, i, r.n, t, max(1, b)) for i, (r, t, b) in enumerate(zip(names, targets, lengths))],
        **{"name": pa.string(), "source_no": pa.int32(), "source_size": pa.int64(), "target": pa.float64(), "length": pa.int64()},
    )
    rows = sized.join(F.broadcast(of_source), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # A word's number in its source: what groups before its own hold, and what is before it there.
    rows = rows.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    here = Window.partitionBy("source_no", "group").orderBy("doc_id", "size", "row_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("source_no", "group").agg(F.sum("size").alias("n"))
    groups = groups.select("source_no", "group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    placed = rows.where("size > 0").withColumn("offset", F.coalesce(F.sum("size").over(here), F.lit(0))).join(groups, ["source_no", "group"])
    first = F.col("base") + F.col("offset")
    pieces = (
        placed.withColumns({"first": first, "last": first + F.col("size")})
        .withColumn("block", F.explode(F.expr("sequence(first div length, (last - 1) div length)")))
        .withColumn("from", F.greatest("first", F.col("block") * F.col("length")))
        .withColumn("to", F.least("last", (F.col("block") + 1) * F.col("length")))
        .withColumn("skipped", F.col("from") - F.col("block") * F.col("length"))
        .select("source_no", "block", "row_id", "doc_id", "skipped", (F.col("from") - F.col("first")).alias("begin"), (F.col("to") - F.col("from")).alias("words"))
    )
    blocks, counts, lasts = np.array([x[1:] for x in plan], np.int64).reshape(-1, 3).T
    shards = -(-int(counts.sum()) // SHARD_SLOTS)
    fill = _slots([x[0] for x in plan], blocks, counts, lasts, shards, seed)
    slots = spark.range(shards).mapInArrow(fill, "shard long, source_no int, block long, turn int, most long")
    # The planner takes the pieces for as few as the documents they come from, and might broadcast them.
    taken = slots.join(pieces.hint("merge"), ["source_no", "block"]).where("skipped < most")
    taken = taken.select("shard", "turn", "row_id", "doc_id", "begin", F.least("words", F.col("most") - F.col("skipped")).alias("words"))
    return rows.select("row_id", "doc_id", "source", "size", "source_size", "target"), taken


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (doc, text, spans), a row (doc, text) for each run of spans without a gap. Texts keep their white space."""
    for batch in chunks(batches):
        words, (_, edges) = segment(batch.column(1)), text_bytes(batch.column(1))
        spans = batch.column(2).flatten()
        row = np.repeat(np.arange(len(batch)), batch.column(2).value_lengths().to_numpy())
        begin = spans.field("begin").to_numpy()
        end = begin + spans.field("words").to_numpy()
        fresh = np.append(True, (row[1:] != row[:-1]) | (begin[1:] != end[:-1]))
        row, begin, end = row[fresh], begin[fresh], end[np.append(fresh[1:], True)]
        # What stands before a text's first word and after its last one belongs to them.
        start = np.where(begin == 0, edges[row], words.start[words.first[row] + begin])
        stop = np.where(end == words.counts[row], edges[row + 1], words.end[words.first[row] + end - 1])
        texts = [words.data[a:b].tobytes().decode() for a, b in zip(start.tolist(), stop.tolist())]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(texts, pa.string())], ["doc", "text"])


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The passages that the mixture takes, as documents with the columns of `docs`.

    In each pass over its source, a document comes back once for each run of words that the pass takes, cut from its text
    as it stands; a wholly taken document keeps its text as it is.
    """
    rows = numbered_rows(docs)
    _, taken = mixture(rows.select("row_id", "doc.doc_id", "doc.source", "doc.text"), share, most, seed)
    spans = taken.groupBy("row_id", "turn").agg(F.sort_array(F.collect_list(F.struct("begin", "words"))).alias("spans"))
    whole = rows.join(spans, "row_id").select(F.col("doc").dropFields("text").alias("doc"), "doc.text", "spans")
    out = whole.mapInArrow(_cut, StructType([whole.schema["doc"], whole.schema["text"]]))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return out.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
