"""Toxic passages as maximal scoring segments of a text.

Each word has a log-odds score: how much more often toxic texts use it than others, with a Dirichlet prior
that draws rare words to 0. Words share the evidence of their first letters, so an unseen form of a known insult
counts as well. All other words cost a little. One pass over a text finds its maximal scoring segments: the
toxic passages. By the statistics of extreme values, a best segment of score S is as surprising in a text of n
words as exp(lambda S) / (K n); a logistic curve turns that into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.labels import PARTS, training_sample
from tipoff.llm.logistic import fit_logistic, fit_mislabelled, probability
from tipoff.llm.words import LETTERS_DIGITS, chunks, mix, run_hashes, segment
from tipoff.session import checkpointed, ship_package

#: Labelled documents to learn from, at most.
TRAINING_ROWS = 20_000
#: Dirichlet prior of each word's count in either kind of text; letters of the beginnings of words that share evidence; cost of a word that tells nothing.
PRIOR = 0.5
STEMS = (4, 6, 8)
COST = 0.1
#: A word is scored when its log-odds are this high and this many standard errors above 0; of these, the surest, at most.
LEAST_ODDS = 1.5
LEAST_Z = 2.5
MOST_WORDS = 500_000


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word, a row with the hashes of the word and of its beginnings; and the number of words before each text."""
    words = segment(texts, LETTERS_DIGITS, lower=True)
    letter = np.flatnonzero((words.data & 0xC0) != 0x80)  # where characters begin
    ends = np.append(letter, len(words.data))
    nth = np.searchsorted(letter, words.start)
    hashes = [words.hash]
    for k in STEMS:
        stop = np.minimum(ends[np.minimum(nth + k, len(letter))], words.end)
        hashes.append(run_hashes(words.data, words.start, stop, lower=True) + np.uint64(k))
    return np.column_stack(hashes), words.first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, part, label, n): in how many of a task's texts each token stands. A word repeated in one text is no more evidence."""
    for batch in chunks(batches):
        hashes, first = tokens(batch.column(0))
        row = np.repeat(np.arange(len(batch)), np.diff(first))
        _, one = np.unique(mix(hashes + mix(row.astype(np.uint64))[:, None]), return_index=True)
        hashes, text = hashes.ravel()[one], row[one // hashes.shape[1]]
        label, part = (batch.column(k).to_numpy()[text] for k in (1, 2))
        for kind, of in ((k, p) for k in (0, 1) for p in range(PARTS)):
            found, n = np.unique(hashes[(label == kind) & (part == of)], return_counts=True)
            same = {x: np.full(len(found), value, np.int32) for x, value in (("part", of), ("label", kind))}
            yield pa.RecordBatch.from_pydict({"token": found.view(np.int64), **same, "n": n.astype(np.int64)})


def passages(scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All maximal scoring segments: (text, begin, end) in words of the text, and their scores.

    `scores` has the words of all texts, `first` where each text begins. Segments of a text are disjoint, and
    no segment gains by growing or shrinking. Only words with a positive score are visited.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    at = np.flatnonzero(scores > 0)
    text = np.searchsorted(first, at, "right") - 1
    out: list[tuple[float, float, int, int, int]] = []
    start, current = 0, -1
    for k, row, low, high in zip(at.tolist(), text.tolist(), sums[at].tolist(), sums[at + 1].tolist()):
        if row != current:
            start, current = len(out), row
        begin = k
        while True:
            j = len(out) - 1
            while j >= start and out[j][0] >= low:
                j -= 1
            if j < start or out[j][1] >= high:
                break
            low, begin = out[j][0], out[j][3]
            del out[j:]
        out.append((low, high, row, begin, k + 1))
    spans = np.array([x[2:] for x in out], np.int64).reshape(-1, 3)
    spans[:, 1:] -= first[spans[:, 0]][:, None]
    return spans, np.array([x[1] - x[0] for x in out], float)


def evidence(surprise: np.ndarray) -> np.ndarray:
    """What the calibration reads: whether a text has a toxic passage, and how surprising its best one is."""
    some = np.isfinite(surprise)
    return np.column_stack([some, np.where(some, surprise, 0.0)])


class Lexicon:
    """Scores of words and of beginnings of words, and the curve from a text's best segment to a probability."""

    def __init__(self, token: np.ndarray, score: np.ndarray) -> None:
        order = np.argsort(token)
        self.token, self.score = np.append(token[order], ~np.uint64(0)), np.append(score[order], 0.0)
        self.beta = np.zeros(3)

    def passages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' toxic passages, their scores, and how surprising each text's best one is (-inf without any).

        Scores are logarithms of likelihood ratios, for which lambda is 1.
        """
        hashes, first = tokens(texts)
        at = np.searchsorted(self.token, hashes)
        scores = np.where(self.token[at] == hashes, self.score[at], 0.0).max(axis=1)
        spans, values = passages(scores - COST, first)
        best = np.zeros(len(texts))
        np.maximum.at(best, spans[:, 0], values)
        return spans, values, np.where(best > 0, best - np.log(np.maximum(np.diff(first), 1)), -np.inf)


def _surprises(lexicons):
    """(surprise, label) of each text, by the lexicon that has not learned from the text's part."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for part, lexicon in enumerate(lexicons.value):
                own = batch.filter(pc.equal(batch.column(2), part))
                if len(own):
                    yield pa.RecordBatch.from_pydict({"surprise": lexicon.passages(own.column(0))[2], "label": own.column(1)})

    return measure


def _learned(counts: DataFrame, without: int | None = None) -> Lexicon:
    """Word scores from the counts of all parts but one."""
    of = lambda kind: F.sum(F.when(F.col("label") == kind, F.col("n")).otherwise(0))
    counts = (counts if without is None else counts.where(F.col("part") != without)).groupBy("token").agg(of(1).alias("toxic"), of(0).alias("other"))
    n_toxic, n_other = (float(x or 0) for x in counts.agg(F.sum("toxic"), F.sum("other")).first())
    if not (n_toxic and n_other):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    toxic, other = F.col("toxic") + PRIOR, F.col("other") + PRIOR
    odds = F.log(toxic / (n_toxic + PRIOR)) - F.log(other / (n_other + PRIOR))
    scored = counts.select("token", odds.alias("score"), (odds / F.sqrt(1 / toxic + 1 / other)).alias("z"))
    telling = scored.where((F.col("score") > LEAST_ODDS) & (F.col("z") > LEAST_Z))
    best = telling.orderBy(F.desc("z"), "token").limit(MOST_WORDS).select("token", "score").toPandas()
    return Lexicon(best["token"].to_numpy(np.int64).view(np.uint64), best["score"].to_numpy(float))


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn word scores and their calibration from at most `rows` labelled documents.

    All of them serve for both: for the calibration, each is scored by words learned from the other parts of the sample.
    Some labels may be wrong. Without labels of both kinds, no word has a score, and every text gets the share of
    label 1 (0.5 without any label).
    """
    spark = docs.sparkSession
    ship_package(spark)
    sample = checkpointed(training_sample(docs, labels, label, rows).select("text", "label", "part"), "sample")
    counts = sample.mapInArrow(_count, "token long, part int, label int, n long").groupBy("token", "part", "label").agg(F.sum("n").alias("n"))
    counts = checkpointed(counts, "words")
    lexicon = _learned(counts)
    others = spark.sparkContext.broadcast([_learned(counts, part) for part in range(PARTS)])
    texts = sample.mapInArrow(_surprises(others), "surprise double, label int").toPandas()
    known, fit = texts["label"].to_numpy(float), fit_mislabelled if texts["label"].nunique() == 2 else fit_logistic
    lexicon.beta = fit(evidence(texts["surprise"].to_numpy(float)), known, penalty=0.01)
    return lexicon


def score_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, passages): the probability that each whole text is toxic, and its toxic passages as word ranges.

    Null and blank texts have the score of a text without any telling word. Rows with a repeated or null doc_id
    are scored one by one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            spans, values, surprise = shared.value.passages(batch.column(1))
            items = pa.StructArray.from_arrays([pa.array(spans[:, 1]), pa.array(spans[:, 2]), pa.array(values)], fields=list(span))
            first = pa.array(np.searchsorted(spans[:, 0], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "score": probability(evidence(surprise), shared.value.beta), "passages": pa.ListArray.from_arrays(first, items)}
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, passages array<struct<begin: long, end: long, score: double>>")
