"""Languages of texts, also of mixed ones: scripts, scores of single words, and the best labelling of a word sequence.

A word is a run of ASCII letters and longer characters. It is judged in three steps:

1. Its script, read from ranges of code points, leaves only the languages that use this script.
2. Each of these gets a score: how much more likely the word's letter groups are in it than in the average candidate.
3. The Viterbi algorithm finds the labelling of all words of a text with the greatest total score, where each change of
   language costs a fixed penalty. So a foreign passage becomes a span of its own, and a single odd word does not.

The letter groups of every learnable text are counted, in tables of a fixed size for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.words import chunks, segment, text_bytes
from tipoff.session import ship_package

#: Size of a language's table of letter groups; groups share slots by hash.
SLOTS = 1 << 16
#: What a change of language within a text costs, in natural-log units of likelihood.
SWITCH_PENALTY = 12.0
#: A language uses a script in which at least this share of its words is written.
SCRIPT_SHARE = 0.01
#: Added to every count, against letter groups never seen.
SMOOTHING = 0.1
#: Bytes of text labelled at once; texts advance together, word by word.
LABELLED_BYTES = 4 << 20

#: First code points of scripts, and of characters that any script uses (script 0). Latin is 1, other scripts follow.
SCRIPT_STARTS = [
    (0x0000, 0), (0x0041, 1), (0x005B, 0), (0x0061, 1), (0x007B, 0), (0x00AA, 1), (0x00AB, 0), (0x00BA, 1), (0x00BB, 0),
    (0x00C0, 1), (0x00D7, 0), (0x00D8, 1), (0x00F7, 0), (0x00F8, 1), (0x02B0, 0), (0x0370, 2), (0x0400, 3), (0x0530, 4),
    (0x0590, 5), (0x0600, 6), (0x0700, 0), (0x0750, 6), (0x0780, 0), (0x0900, 7), (0x0980, 8), (0x0A00, 9), (0x0A80, 10),
    (0x0B00, 11), (0x0B80, 12), (0x0C00, 13), (0x0C80, 14), (0x0D00, 15), (0x0D80, 16), (0x0E00, 17), (0x0E80, 18),
    (0x0F00, 19), (0x1000, 20), (0x10A0, 21), (0x1100, 22), (0x1200, 23), (0x13A0, 0), (0x1780, 24), (0x1800, 25),
    (0x18B0, 0), (0x1E00, 1), (0x1F00, 2), (0x2000, 0), (0x3040, 26), (0x3100, 0), (0x3130, 22), (0x3190, 0), (0x3400, 27),
    (0x4DC0, 0), (0x4E00, 27), (0xA000, 0), (0xAC00, 22), (0xD7B0, 0), (0xF900, 27), (0xFB00, 0), (0x20000, 27), (0x323B0, 0),
]
_STARTS = np.array([x for x, _ in SCRIPT_STARTS])
_SCRIPTS = np.array([x for _, x in SCRIPT_STARTS])
SCRIPTS = int(_SCRIPTS.max()) + 1

_BYTES = np.arange(256)
#: Bytes of words with A-Z lower-cased, and 0 for all others.
_CODES = np.where(_BYTES >= 0x80, _BYTES, np.where(((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A), _BYTES | 32, 0)).astype(np.uint32)


class _Letters(NamedTuple):
    """The words of some texts with all that is counted or scored of them."""

    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: and the byte after its last
    first: np.ndarray  #: each text's first word; one entry more than texts
    script: np.ndarray  #: each word's script
    slots: np.ndarray  #: slots of the letter groups, word by word
    slots_of: np.ndarray  #: where each word's slots start
    place: np.ndarray  #: characters before each byte, over all texts
    text_start: np.ndarray  #: first byte of each text


def _letters(texts: pa.Array) -> _Letters:
    """`texts` end with a space, so that no word reaches into the next text."""
    data, offsets = text_bytes(texts)
    lowered = _CODES[data]
    inside = lowered > 0
    edge = np.diff(inside, prepend=False)
    start, end = np.flatnonzero(edge & inside), np.flatnonzero(edge & ~inside)
    # A letter group is a byte of a word, or the one after it, with the two bytes before; edges of the word count as 0.
    code = lowered.copy()
    code[1:] |= lowered[:-1] << np.uint32(8)
    code[2:] |= np.where(inside[1:-1], lowered[:-2], 0) << np.uint32(16)
    grouped = inside.copy()
    grouped[end] = True
    slots = ((code[grouped] * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    slots_of = np.concatenate([[0], np.cumsum(end - start + 1)])
    script = np.ones(len(start), np.int64)
    if len(long := np.flatnonzero(data >= 0xC0)):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        lead, more = padded[long].astype(np.int64), [padded[long + i].astype(np.int64) & 0x3F for i in (1, 2, 3)]
        two, three = (lead & 0x1F) << 6 | more[0], (lead & 0x0F) << 12 | more[0] << 6 | more[1]
        point = np.where(lead < 0xE0, two, np.where(lead < 0xF0, three, (lead & 0x07) << 18 | more[0] << 12 | more[1] << 6 | more[2]))
        word = np.searchsorted(start, long, "right") - 1
        ascii_before = np.concatenate([[0], np.cumsum(data < 0x80)])
        script = (ascii_before[end] > ascii_before[start]).astype(np.int64)
        np.maximum.at(script, word, _SCRIPTS[np.searchsorted(_STARTS, point, "right") - 1])
    place = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return _Letters(start, end, np.searchsorted(start, offsets), script, slots, slots_of, place, offsets)


class LanguageModel(NamedTuple):
    """What was learned: scores of letter groups, and which languages use which script."""

    languages: list[str]
    scores: np.ndarray  #: log-likelihood of each slot, by slot and language
    uses: np.ndarray  #: by script and language
    frequent: int  #: the language with most words


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts for each language: letter groups by slot, then words by script."""
    totals: dict[str, np.ndarray] = {}
    for batch in chunks(batches):
        letters = _letters(batch.column(0))
        names = batch.column(1).dictionary_encode()
        found = names.dictionary.to_pylist()
        language = np.repeat(names.indices.to_numpy(), np.diff(letters.first)).astype(np.int64)
        groups = np.bincount(np.repeat(language * SLOTS, np.diff(letters.slots_of)) + letters.slots, minlength=len(found) * SLOTS)
        words = np.bincount(language * SCRIPTS + letters.script, minlength=len(found) * SCRIPTS)
        for name, *counts in zip(found, groups.reshape(-1, SLOTS), words.reshape(-1, SCRIPTS)):
            totals[name] = totals.get(name, 0) + np.concatenate(counts)
    if totals:
        blobs = [x.astype(np.int64).tobytes() for x in totals.values()]
        yield pa.RecordBatch.from_pydict({"lang": list(totals), "counts": pa.array(blobs, pa.binary())})


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x, np.int64) for x in table["counts"].to_pylist())
    return pa.table({"lang": table["lang"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from every row with a `text` and a `lang`. Rows without either are ignored.

    The driver receives one table of fixed size for each language (0.5 MB), so `lang` should hold language codes, not free text.
    """
    ship_package(docs.sparkSession)
    known = docs.where("text is not null and lang is not null").select(F.concat("text", F.lit(" ")).alias("text"), "lang")
    tables = known.mapInArrow(_counts, "lang string, counts binary").groupBy("lang").applyInArrow(_summed, "lang string, counts binary")
    found = sorted((r["lang"], np.frombuffer(bytes(r["counts"]), np.int64)) for r in tables.collect())
    found = [(name, counts) for name, counts in found if counts.any()]
    if not found:
        return LanguageModel([], np.zeros((SLOTS, 0)), np.zeros((SCRIPTS, 0), bool), 0)
    counts = np.stack([x for _, x in found], axis=1)
    groups, words = counts[:SLOTS] + SMOOTHING, counts[SLOTS:]
    uses = words >= SCRIPT_SHARE * words.sum(axis=0)
    uses[~uses.any(axis=1)] = True  # a script that no language uses leaves all of them
    uses[0] = True
    scores = np.log(groups / groups.sum(axis=0)).astype(np.float32)
    return LanguageModel([name for name, _ in found], scores, uses, int(words.sum(axis=0).argmax()))


def word_scores(letters: _Letters, model: LanguageModel) -> np.ndarray:
    """Each word's score in each language, against the mean of its candidates; languages of other scripts are far below."""
    slots_of = letters.slots_of
    total = np.add.reduceat(model.scores[letters.slots], slots_of[:-1], axis=0) if len(letters.start) else np.zeros((0, len(model.languages)))
    may = model.uses[letters.script]
    total = total - (total * may).sum(axis=1, keepdims=True) / may.sum(axis=1, keepdims=True)
    return np.where(may, total, -1000.0)


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path through its text. `first` tells where texts start.

    Most texts are in one language. Where no stretch of words gains more than half the penalty in any other language than the
    text's best one, no path with a change can win, so that language is the answer. The others go through `viterbi`.
    """
    size = np.diff(first)
    row = np.repeat(np.arange(len(size)), size)
    sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=float)])
    best = (sums[first[1:]] - sums[first[:-1]]).argmax(axis=1)
    labels = best[row]
    if not len(row):
        return labels
    filled = np.flatnonzero(size)
    gain = np.zeros(len(filled))
    own = scores[np.arange(len(row)), labels].astype(float)
    for other in range(scores.shape[1]):
        sums = np.concatenate([[0.0], np.cumsum(scores[:, other] - own)])
        below = (sums.max() - sums.min() + 1) * row  # puts each text's sums below those of the texts before it
        lowest = np.minimum.accumulate(sums[:-1] - below) + below
        gain = np.maximum(gain, np.maximum.reduceat(sums[1:] - lowest, first[filled]))
    mixed = filled[gain > penalty / 2 - 0.01]
    inside = np.isin(row, mixed)
    labels[inside] = viterbi(scores[inside], np.concatenate([[0], np.cumsum(size[mixed])]), penalty)
    return labels


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path, word by word.

    All texts advance together, longest first, so that each step is one operation on those that have not ended.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start = first[order]
    active = np.searchsorted(-size[order], -np.arange(size.max(initial=0) + 1), "left")  # texts with more than 0, 1, ... words
    before = np.empty(scores.shape, np.int16)  # the previous word's language, on the best path to each language
    own = np.arange(scores.shape[1], dtype=np.int16)
    value, last = np.zeros((len(size), scores.shape[1])), np.zeros(len(size), np.int64)
    for i, n in enumerate(active[:-1].tolist()):
        value, at = value[:n], start[:n] + i
        best = value.argmax(axis=1)
        switched = (value[np.arange(n), best] - penalty)[:, None]
        stays = value >= switched
        before[at] = np.where(stays, own, best[:, None])
        value = np.where(stays, value, switched) + scores[at]
        last[active[i + 1] : n] = value[active[i + 1] :].argmax(axis=1)
    labels = np.empty(len(scores), np.int64)
    for i in range(len(active) - 2, -1, -1):
        at, now = start[: active[i]] + i, last[: active[i]]
        labels[at] = now
        last[: active[i]] = before[at, now]
    return labels


def _spans(letters: _Letters, labels: np.ndarray, names: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(each text's spans; text, language and number of characters of each span)."""
    row = np.repeat(np.arange(len(letters.first) - 1), np.diff(letters.first))
    opens = np.ones(len(labels), bool)
    opens[1:] = (labels[1:] != labels[:-1]) | (row[1:] != row[:-1])
    head = np.flatnonzero(opens)
    tail = np.append(head[1:], len(labels)) - 1 if len(head) else head
    row, label = row[head], labels[head]
    base = letters.place[letters.text_start[row]]
    start, end = letters.place[letters.start[head]] - base, letters.place[letters.end[tail]] - base
    items = pa.StructArray.from_arrays([names.take(pa.array(label)), pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["lang", "start", "end"])
    offsets = np.searchsorted(row, np.arange(len(letters.first)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items), row, label, end - start


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """(doc_id, lang, score, spans) for each row's whole `text`.

    `spans` lists the stretches of one language: (lang, start, end) in characters, end exclusive, from the first letter to the
    last. `lang` is the language of most characters in spans (the first by name of several), `score` their share, from 0 to 1.
    A text that is null or has no letter is `und`, with score 0 and no spans; so is every text if nothing was learned.
    Repeated or null doc_ids are labelled row by row. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, lang string, score double, spans array<struct<lang: string, start: long, end: long>>"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array(model.languages, pa.string())
        for batch in chunks(batches, size=LABELLED_BYTES):
            letters = _letters(batch.column(1))
            labels = best_labels(word_scores(letters, model), letters.first, penalty)
            spans, row, lang, size = _spans(letters, labels, names)
            held = np.bincount(row * len(names) + lang, size, len(batch) * len(names)).reshape(len(batch), len(names))
            best, total = held.argmax(axis=1), held.sum(axis=1)
            score = held[np.arange(len(batch)), best] / np.maximum(total, 1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), "lang": names.take(pa.array(best)), "score": score, "spans": spans})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.expr("cast(array() as array<struct<lang: string, start: long, end: long>>)").alias("spans"))
    return docs.select("doc_id", F.when(has_letter, F.concat("text", F.lit(" "))).alias("text")).mapInArrow(label, schema).select(
        "doc_id", F.when(F.size("spans") > 0, F.col("lang")).otherwise("und").alias("lang"), "score", "spans"
    )
