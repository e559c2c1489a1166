"""Word segmentation and hashing of whole Arrow text columns with numpy.

Words are maximal runs of bytes of one class. UTF-8 keeps ASCII bytes out of longer characters, so
a class over ASCII characters can be tested byte by byte. All functions treat a null text as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are segmented at once; one longer text is still handled whole. Working arrays take about 100 times as much,
#: in every Python worker.
CHUNK_BYTES = 1 << 18

#: The pattern of a word between white space, for SQL functions.
WORD = r"[^\x20\x09-\x0D]+"

_BYTES = np.arange(256)
#: Bytes of words that white space separates.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII letters and digits, and every byte of a longer character.
LETTERS_DIGITS = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
_CODES_LOWER = _CODES[_LOWER]


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for positions below `size`."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        out = np.full(size, base, np.uint64)
        out[0] = 1
        both.append(np.multiply.accumulate(out))
    return both[0], both[1]


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(size).bit_length()))


class Words(NamedTuple):
    """The words of some texts, in order."""

    data: np.ndarray  #: all texts' bytes, end to end
    start: np.ndarray  #: each word's first byte
    end: np.ndarray  #: and the byte after its last
    first: np.ndarray  #: each text's first word; one entry more than texts
    hash: np.ndarray  #: 64-bit hash of each word

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one entry more than texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hash of each run of bytes, the same wherever it stands."""
    power, inverse = _powers_for(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES_LOWER if lower else _CODES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def segment(texts: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Split texts into runs of bytes of `kind`. `lower` hashes A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = kind[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), run_hashes(data, start, end, lower))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` consecutive word hashes, also of runs that cross texts."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _powers_for(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * power[: len(hashes)], out=sums[1:])
    return mix((sums[width:] - sums[:count]) * inverse[:count])


def windows_within(first: np.ndarray, width: int) -> np.ndarray:
    """Start positions of the windows of `width` words that lie within one text."""
    per_text = np.maximum(np.diff(first) - width + 1, 0)
    shift = np.repeat(first[:-1] - (np.cumsum(per_text) - per_text), per_text)
    return np.arange(per_text.sum()) + shift


def shingle_sets(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct `width`-word shingles, sorted by hash, and where each set starts.

    A text with fewer words, but not none, has one shingle: its whole word sequence.
    """
    at = windows_within(words.first, width)
    hashes = window_hashes(words.hash, width)[at] if len(at) else np.zeros(0, np.uint64)
    counts = words.counts
    rows = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(1, width):
            some = counts[short] == k
            begin = words.first[short[some]]
            total = np.full(some.sum(), k, np.uint64)
            for j in range(k):
                total = mix(total * np.uint64(_BASE) + words.hash[begin + j])
            whole[some] = total
        hashes, rows = np.concatenate([hashes, whole]), np.concatenate([rows, short])
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(rows[order], kind="stable")]
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most `size` bytes, or one text.

    After each batch, Arrow gives the memory that it no longer uses back to the system; a worker would else keep it for its lifetime.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        _, offsets = text_bytes(texts)
        begin = 0
        while begin < len(texts):
            stop = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, "right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop
        pa.default_memory_pool().release_unused()
