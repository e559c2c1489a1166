"""Text quality by naive Bayes support vectors.

A text's features are which n-grams of word shapes it has: how words are written, end and repeat, whatever their
language. Each indicator is scaled by the log ratio of its frequency in the two classes, as naive Bayes would weigh it. A
linear hinge-loss model of the scaled indicators is fitted by dual coordinate descent, and a logistic
curve turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.llm.labels import training_sample
from tipoff.llm.logistic import fit_logistic, probability
from tipoff.llm.words import chunks, mix, segment
from tipoff.session import ship_package

#: Labelled documents to learn from, at most; slots that n-grams are hashed to; longest n-gram.
TRAINING_ROWS = 10_000
SLOTS = 1 << 18
LONGEST = 4
#: Hinge-loss penalty, passes over the rows, and smoothing of the class counts.
PENALTY = 0.1
PASSES = 15
SMOOTHING = 1.0

_KINDS = np.zeros(256, np.uint8)  # letters are 0
for _kind, _characters in enumerate(("0123456789", ".", ",;:", "!?", "#$%&*", "|<>", "'\"()[]{}-_/\\=+@~^`"), 1):
    _KINDS[[ord(x) for x in _characters]] = _kind
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_LOWER = (np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of each distinct n-gram of word shapes, in order."""
    words = segment(texts)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data, start, end = words.data, words.start, words.end
    capitals, small = (np.concatenate([[0], np.cumsum(x[data])]) for x in (_UPPER, _LOWER))
    capitals, small = capitals[end] - capitals[start], small[end] - small[start]
    again = np.zeros(len(start), np.int64)
    for back in (1, 2):
        again[back:] |= (words.hash[back:] == words.hash[:-back]).astype(np.int64) << (back - 1)
    shape = _KINDS[data[start]].astype(np.int64)
    shape = shape * 8 + _KINDS[data[end - 1]]
    shape = shape * 3 + np.where(capitals == 0, 0, np.where((small == 0) & (capitals > 1), 2, 1))
    shape = (shape * 3 + np.digitize(end - start, [4, 20])) * 4 + again
    row, found = words.row, []
    code = mix(shape.astype(np.uint64) + np.uint64(1))
    gram = code
    for n in range(1, LONGEST + 1):  # `gram` holds the n-gram that starts at each word
        inside = row[: len(gram)] == row[n - 1 :]
        found.append(row[: len(gram)][inside] * SLOTS + (gram[inside] % np.uint64(SLOTS)).astype(np.int64))
        if len(gram) < 2:
            break
        gram = mix(gram[:-1] * np.uint64(31) + code[n:])
    key = np.unique(np.concatenate(found))
    return key // SLOTS, key % SLOTS


def _sparse_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        row, slot = indicators(batch.column(0))
        first = np.searchsorted(row, np.arange(len(batch) + 1))
        blobs = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_pydict({"slots": pa.array(blobs, pa.binary()), "label": batch.column(1), "calibrates": batch.column(2)})


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, label: np.ndarray, penalty: float, passes: int, seed: int = 5) -> np.ndarray:
    """Weights of the squared-hinge-loss linear model of indicators scaled by `scale`; labels are 1 and -1."""
    weights, dual = np.zeros(len(scale)), np.zeros(len(rows))
    values = [scale[x] for x in rows]
    diagonal = np.array([(x * x).sum() for x in values]) + 0.5 / penalty
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(rows)).tolist():
            slope = label[i] * (weights[rows[i]] @ values[i]) - 1 + dual[i] * 0.5 / penalty
            new = max(0.0, dual[i] - slope / diagonal[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * label[i] * values[i]
                dual[i] = new
    return weights


class QualityModel:
    """Weight of each slot's indicator, and the curve from their sum to a probability."""

    def __init__(self, weights: np.ndarray, beta: np.ndarray) -> None:
        self.weights, self.beta = weights.astype(np.float32), beta

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, slot = indicators(texts)
        margin = np.bincount(row, self.weights[slot], len(texts))
        return probability(margin[:, None], self.beta)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most `rows` labelled documents, of which every fourth only calibrates the probabilities.

    Without labels of both kinds, every text gets the share of label 1 (0.5 without any label).
    """
    ship_package(docs.sparkSession)
    found = training_sample(docs, labels, label, rows).mapInArrow(_sparse_rows, "slots binary, label int, calibrates boolean").toPandas()
    slots = [np.frombuffer(x, np.int32) for x in found["slots"]]
    target = found["label"].to_numpy(float)
    if len(set(target)) < 2:
        return QualityModel(np.zeros(SLOTS), fit_logistic(np.zeros((len(target), 1)), target))
    fitted = ~found["calibrates"].to_numpy(bool)
    if len(set(target[fitted])) < 2:
        fitted[:] = True
    logs = []
    for kind in (1, 0):
        of = [slots[i] for i in np.flatnonzero(fitted & (target == kind))]
        counts = np.bincount(np.concatenate(of), minlength=SLOTS) + SMOOTHING
        logs.append(np.log(counts / (len(of) + 2 * SMOOTHING)))
    ratio = logs[0] - logs[1]
    own = np.flatnonzero(fitted)
    weights = dual_coordinate_descent([slots[i] for i in own], ratio, np.where(target[own] == 1, 1.0, -1.0), PENALTY, PASSES) * ratio
    rest = np.flatnonzero(~fitted) if (~fitted).any() and len(set(target[~fitted])) == 2 else own
    margin = np.array([weights[slots[i]].sum() for i in rest])
    return QualityModel(weights, fit_logistic(margin[:, None], target[rest]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the probability that each whole text is of good quality.

    Null and blank texts have no n-gram and get the score of the model's constant. Rows with a repeated or null doc_id are
    scored one by one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "score": shared.value.scores(batch.column(1))})

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
