"""Token-id files: documents' ids in ascending doc_id order, compressed by Re-Pair grammars.

A file row is a block of whole documents with about `BLOCK_IDS` ids. Within a block, pairs of ids
that are frequent are replaced by new symbols again and again; the block stores its rules, the
number of ids that each symbol stands for, and the remaining symbols in 16 bits each. With the
expansion lengths, a reader finds and expands any document without expanding those before it.
Files are Parquet, so Spark commits them as a whole and rewrites what a lost executor had written.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.packed import runs
from tipoff.llm.words import NOT_SPACE, chunks, mix, run_hashes, text_bytes
from tipoff.session import ship_package

#: Ids after which a block is closed; a longer document is one block.
BLOCK_IDS = 1_000_000
#: Symbols are 16-bit numbers: ids of the vocabulary first, then the rules' symbols.
SYMBOLS = 1 << 16
#: Rounds of pair replacement, and how often a pair must occur to get a symbol.
ROUNDS = 4
LEAST_COUNT = 16
#: Places for the pieces of text whose ids a worker remembers (a power of 2), and when it starts anew.
PLACES = 1 << 21
MOST_REMEMBERED_IDS = 8_000_000
#: Pieces of text that the tokenizer gets as one string.
JOINED_PIECES = 256
#: Slots in which pairs are counted (a power of 2).
PAIR_BITS = 18

BLOCK_SCHEMA = (
    "part int, block int, doc_ids binary, doc_nulls binary, doc_lengths binary, "
    "n_ids long, rules binary, rule_lengths binary, symbols binary"
)
_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.binary()), ("doc_nulls", pa.binary()), ("doc_lengths", pa.binary())]
    + [("n_ids", pa.int64()), ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())]
)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_STOP = np.zeros(256, bool)
_STOP[[ord(x) for x in ".,;:!?"]] = True


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where byte-level BPE always starts a new piece, whatever stands around them.

    These are the texts' starts, white space after a character that is none, and a stop after an
    ASCII letter. Splitting there leaves the ids unchanged.
    """
    space = ~NOT_SPACE[data]
    start = np.zeros(len(data), bool)
    start[1:] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _LETTER[data[:-1]])
    at = np.flatnonzero(start)
    b1, b2, b3 = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
    # Longer white-space characters: U+0085, U+00A0; U+1680; U+2000 to 200A, 2028, 2029, 202F; U+205F; U+3000.
    wide = (b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0))
    wide |= (b3 == 0xE1) & (b2 == 0x9A) & (b1 == 0x80)
    wide |= (b3 == 0xE2) & (b2 == 0x80) & ((b1 <= 0x8A) | (b1 == 0xA8) | (b1 == 0xA9) | (b1 == 0xAF))
    wide |= (b3 == 0xE2) & (b2 == 0x81) & (b1 == 0x9F)
    wide |= (b3 == 0xE3) & (b2 == 0x80) & (b1 == 0x80)
    start[at[wide]] = False
    start[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes whole texts; the tokenizer sees each distinct piece of text once while it is remembered.

    A piece's hash names its place in the memory; a new piece takes the place of an older one.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs a task on each core already; the library's own threads would only add memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A character of a byte-level token stands for one byte; added tokens are stored as they are.
        self.widths = np.zeros(SYMBOLS, np.int64)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.widths[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.widths[i] = len(token.content.encode())
        self.hashes = np.zeros(PLACES, np.uint64)
        self.begin = np.zeros(PLACES, np.int32)
        self.length = np.zeros(PLACES, np.int32)
        self.ids, self.used = np.zeros(MOST_REMEMBERED_IDS + (1 << 20), np.uint16), 0

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces' ids begin in the memory, and their numbers.

        Pieces are encoded end to end where the tokenizer is sure to start anew at each; the ids' widths in bytes tell them apart.
        """
        lengths = []
        first = self.used
        for k in range(0, len(pieces), 20_000):
            some = pieces[k : k + 20_000]
            ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)))
            joined = b"".join(some)
            starts = _piece_starts(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]))
            apart = np.flatnonzero(~np.isin(ends[:-1], starts)) + 1
            cuts = [0, *ends[np.union1d(apart, np.arange(JOINED_PIECES, len(some), JOINED_PIECES)) - 1].tolist(), len(joined)]
            texts = [joined[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            ids = np.fromiter(chain.from_iterable(found), np.uint16, sum(map(len, found)))
            id_ends = np.cumsum(self.widths[ids])
            last = np.searchsorted(id_ends, ends)
            if not np.array_equal(id_ends[np.minimum(last, len(ids) - 1)], ends):
                raise ValueError("the tokenizer is not a byte-level BPE: its ids do not stand for the bytes of the text")
            lengths.append(np.diff(last, prepend=-1).astype(np.int32))
            if self.used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(1 << 20, len(ids)), np.uint16)])
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
        lengths = np.concatenate(lengths)
        return (first + np.cumsum(lengths) - lengths).astype(np.int32), lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by the end id 0, and the number of ids of each text with it."""
        data, offsets = text_bytes(texts)
        start = _piece_starts(data, offsets)
        end = np.append(start[1:], len(data))
        if self.used > MOST_REMEMBERED_IDS:
            self.hashes[:], self.used = 0, 0
        hashes = run_hashes(data, start, end)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        begin, length = self.begin[place], self.length[place]
        new = np.flatnonzero(self.hashes[place] != hashes)
        if len(new):
            _, some, each = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw, at = data.tobytes(), new[some]
            first, count = self._encode_pieces([raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
            begin[new], length[new] = first[each], count[each]
            # Of pieces with one place, all three columns must keep the same.
            _, last = np.unique(place[at], return_index=True)
            at, first, count = at[last], first[last], count[last]
            self.hashes[place[at]], self.begin[place[at]], self.length[place[at]] = hashes[at], first, count
        ends = np.cumsum(length, dtype=np.int32)
        counts = np.diff(np.append(0, ends)[np.searchsorted(start, offsets)]).astype(np.int64) + 1
        steps = np.ones(int(ends[-1]) if len(ends) else 0, np.int32)  # the ids' places in the memory, as steps from one to the next
        filled = length > 0
        jumps, run = begin[filled], length[filled]
        if len(jumps):
            steps[ends[filled] - run] = np.append(jumps[0], jumps[1:] - jumps[:-1] - run[:-1] + 1)
        ids = self.ids[np.cumsum(steps, dtype=np.int32)]
        return np.insert(ids, np.cumsum(counts - 1), 0), counts


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (symbols, rules, expansion lengths). Rule k replaces its two symbols by vocabulary + k."""
    symbols, rules = ids.astype(np.uint16), [np.zeros((0, 2), np.uint16)]
    free, size = SYMBOLS - vocabulary, 1 << PAIR_BITS
    for rounds_left in range(ROUNDS, 0, -1):
        if len(symbols) < 2 or free <= 0:
            break
        pairs = symbols[:-1].astype(np.uint32) << np.uint32(16) | symbols[1:]
        slot = ((pairs * np.uint32(2654435761)) >> np.uint32(32 - PAIR_BITS)).astype(np.int64)
        counts = np.bincount(slot, minlength=size)
        named = np.zeros(size, np.uint32)  # of the pairs that share a slot, one can get a symbol
        named[slot] = pairs
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        most = -(-free // rounds_left)
        if len(frequent) > most:
            frequent = frequent[np.argsort(-counts[frequent], kind="stable")[:most]]
        if not len(frequent):
            break
        symbol = np.zeros(size, np.uint16)
        symbol[frequent] = SYMBOLS - free + np.arange(len(frequent))
        rules.append(np.stack([named[frequent] >> np.uint32(16), named[frequent] & np.uint32(0xFFFF)], 1).astype(np.uint16))
        free -= len(frequent)
        at = np.flatnonzero((symbol[slot] > 0) & (named[slot] == pairs))
        starts, lengths = runs(at - np.arange(len(at)))  # neighbours overlap: every other one is replaced
        at = at[(np.arange(len(at)) - np.repeat(starts, lengths)) % 2 == 0]
        symbols[at] = symbol[slot[at]]
        symbols = np.delete(symbols, at + 1)
    rules = np.concatenate(rules)
    lengths = np.ones(vocabulary + len(rules), np.uint32)
    _measure(lengths, rules, vocabulary)
    return symbols, rules, lengths[vocabulary:]


def _measure(lengths: np.ndarray, rules: np.ndarray, vocabulary: int) -> None:
    """Expansion lengths of the rules; a rule only uses symbols before its own."""
    done = 0
    while done < len(rules):
        ready = (rules[done:] < vocabulary + done).all(axis=1)
        stop = done + (len(ready) if ready.all() else int(np.argmin(ready)))
        lengths[vocabulary + done : vocabulary + stop] = lengths[rules[done:stop]].sum(axis=1)
        done = stop


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    while len(at := np.flatnonzero(symbols >= vocabulary)):
        pair = rules[symbols[at].astype(np.int64) - vocabulary]
        symbols = symbols.copy()
        symbols[at] = pair[:, 0]
        symbols = np.insert(symbols, at + 1, pair[:, 1])
    return symbols


def document_ids(symbols: np.ndarray, rules: np.ndarray, rule_lengths: np.ndarray, vocabulary: int, begin: int, end: int) -> np.ndarray:
    """Ids `begin` to `end` of a block; only the symbols that cover them are expanded."""
    lengths = np.concatenate([np.ones(vocabulary, np.int64), rule_lengths.astype(np.int64)])[symbols]
    ends = np.cumsum(lengths)
    first, last = np.searchsorted(ends, begin, "right"), np.searchsorted(ends, end, "left")
    skip = begin - (ends[first] - lengths[first]) if first < len(ends) else 0
    return expand(symbols[first : last + 1], rules, vocabulary)[skip : skip + end - begin]


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder, which all its tasks use: Spark sends a task's own function anew, but this one by name."""
    return PieceEncoder(tokenizer_json)


def _writer(tokenizer_json: str, vocabulary: int):
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        part, block = TaskContext.get().partitionId(), 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([x for x, _, _ in held])
            ids = np.concatenate([x for _, x, _ in held])
            symbols, rules, lengths = compress(ids, vocabulary)
            row = [part, block, doc_ids.fill_null(0).to_numpy().tobytes(), np.array(doc_ids.is_null()).tobytes()]
            row += [np.concatenate([x for _, _, x in held]).tobytes(), len(ids), rules.tobytes(), lengths.tobytes(), symbols.tobytes()]
            held.clear()
            return pa.RecordBatch.from_pylist([dict(zip(_ARROW.names, row))], schema=_ARROW)

        for batch in chunks(batches):
            held.append((batch.column(0), *encoder.encode(batch.column(1))))
            if sum(len(x) for _, x, _ in held) >= BLOCK_IDS:
                yield closed()
                block += 1
        if held:
            yield closed()

    return write


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str) -> None:
    """Encode every document's whole text and write the ids, in ascending doc_id order, to `path`.

    `tokenizer_json` is a byte-level BPE tokenizer's file content with at most 65,000 ids. An end id
    0 follows each document; null texts are empty. Documents without doc_id come first; rows that repeat a
    doc_id follow each other, ordered by their texts. Other columns are ignored. An empty table gives no blocks.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_writer(tokenizer_json, vocabulary), BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def _reader(vocabulary: int):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], np.uint16).reshape(-1, 2)
                ids = expand(np.frombuffer(row["symbols"], np.uint16), rules, vocabulary).astype("<u4")
                lengths = np.frombuffer(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                doc_ids = pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=np.frombuffer(row["doc_nulls"], bool))
                columns = [doc_ids, pa.array(row["start"] + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return read


def read_token_files(spark, path: str, vocabulary: int) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document in the files.

    `start` counts the ids of all documents before it; the CRC is that of the ids as little-endian
    unsigned 32-bit integers. Both include the end ids.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each written partition
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("ids")).select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("offset"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("base") + F.col("offset")).alias("start"))
    rows = blocks.join(F.broadcast(starts) if starts.count() < 1_000_000 else starts, ["part", "block"])
    return rows.select("start", "doc_ids", "doc_nulls", "doc_lengths", "rules", "symbols").mapInArrow(
        _reader(vocabulary), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
