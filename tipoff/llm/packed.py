"""Shuffling hashed items in packed columns.

Text operators produce hashes by the hundred per document. As rows they would cost far more to
move than they hold, so each task packs the hashes of one bucket, and what belongs to them, into
binary columns. Spark shuffles these rows by bucket; a reducer sorts one bucket's hashes at a time.
A bucket is a range of hash values, so buckets are even unless one hash repeats; what a task has
of one key is therefore reduced before it is packed. The number of buckets follows the session's
shuffle partitions, which are sized to the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import SparkSession

#: Buckets for each shuffle partition; several, so that partitions come out even.
BUCKETS_PER_PARTITION = 16


def bucket_count(spark: SparkSession, per_partition: int = BUCKETS_PER_PARTITION) -> int:
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes before all second bytes: high bytes are mostly equal, so they compress away."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes()


def unpack(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(blob, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def unpack_all(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.concatenate([unpack(x, kind) for x in blobs]) if blobs else np.zeros(0, kind)


def deal(hashes: np.ndarray, columns: list[np.ndarray], buckets: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(bucket, its hashes, the columns' values beside them), for each bucket with hashes.

    The bucket comes from the high bits, so the low bits alone tell hashes of one bucket apart, but for
    chance matches. Callers that check what they find can leave out the high ones.
    """
    order = np.argsort(hashes)
    hashes = hashes[order]
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    columns = [x[order] for x in columns]
    for begin, end in zip(starts, np.append(starts[1:], len(hashes))):
        yield int(bucket[begin]), hashes[begin:end], [x[begin:end] for x in columns]


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
    return starts, np.diff(np.append(starts, len(sorted_values)))
