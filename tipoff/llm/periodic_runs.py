"""Stretches of a text that repeat the same words over and over, and the text with each reduced to one repetition.

A run is a stretch of words with a smallest period q (words q apart are equal) that neither neighbouring word continues.

A text's words are read one by one. The suffixes of what was read so far form a path to the root in the suffix tree of the
reversed words, which is the link tree of their suffix automaton. Each node on the path remembers where its words ended last, and
nodes with the same answer form segments, as the preferred paths of a link-cut tree do. Reading a word recolours its whole path.
For each old segment, the distance p to that last end and the length L of the segment's longest suffix say that the last L + p
words have period p. With L >= p this is a square, and the longest one found for a start and a period is a run.

The automaton is only built for stretches that can hold a run: all words of a run lie in short windows that the text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.llm.packed import runs as equal_runs
from tipoff.llm.words import chunks, mix, segment, window_hashes, windows_within
from tipoff.session import ship_package

#: A run has this many words at least ...
MIN_WORDS = 24
#: ... and repeats its period this many times.
MIN_PERIODS = 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """(longest length and link of each state, the state of each prefix). State 0 is the root, linked to -1."""
    length, link, moves, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        moves.append({})
        state, last = last, new
        prefixes.append(new)
        while state >= 0 and word not in moves[state]:
            moves[state][word] = new
            state = link[state]
        if state < 0:
            continue
        target = moves[state][word]
        if length[target] != length[state] + 1:
            split = len(length)
            length.append(length[state] + 1)
            link.append(link[target])
            moves.append(moves[target].copy())
            while state >= 0 and moves[state].get(word) == target:
                moves[state][word] = split
                state = link[state]
            link[target] = target = split
        link[new] = target
    return length, link, prefixes


def _heavy_heads(length: list[int], link: list[int]) -> list[int]:
    """The top of each state's heavy path; a path to the root crosses few of them."""
    order = np.argsort(-np.array(length), kind="stable").tolist()
    size, heavy = [1] * len(length), [0] * len(length)
    for state in order[:-1]:
        size[link[state]] += size[state]
    for state in order[:-1]:
        if not heavy[link[state]] or size[state] > size[heavy[link[state]]]:
            heavy[link[state]] = state
    head = list(range(len(length)))
    for state in reversed(order):
        if heavy[state]:
            head[heavy[state]] = head[state]
    return head


def runs_of(words: list, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period. `min_periods` is 2 or more."""
    length, link, prefixes = suffix_automaton(words)
    head = _heavy_heads(length, link)
    segments: dict[int, list[tuple[int, int]]] = {}  # by heavy path, deepest first: longest suffix, and where it ended last
    ends: dict[tuple[int, int], int] = {}
    for now, state in enumerate(prefixes):
        seen = -1
        while state >= 0:
            top, longest = head[state], length[state]
            path = segments.setdefault(top, [])
            passed = []
            while path and path[-1][0] <= longest:
                passed.append(path.pop())
            if path and (not passed or passed[-1][0] < longest):
                passed.append((longest, path[-1][1]))
            path.append((longest, now))
            for common, before in reversed(passed):
                if before != seen:  # else the upper end of the segment before
                    seen, period = before, now - before
                    if common >= (min_periods - 1) * period and common + period >= min_words:
                        ends[now - common - period + 1, period] = now
            state = link[top]
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items())


def repeated_stretches(hashes: np.ndarray, first: np.ndarray, width: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of words in windows of `width` words that their text has at least `times` times."""
    at = windows_within(first, width)
    if not len(at):
        return at, at
    row = np.searchsorted(first, at, "right").astype(np.uint64)
    keys = mix(window_hashes(hashes, width)[at] + row * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    starts, counts = equal_runs(keys[order])
    at = at[order[np.repeat(counts >= times, counts)]]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + width, -1)
    inside = np.cumsum(edges) > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    between = first[(first > 0) & (first < len(hashes))]  # a stretch ends with its text
    opens[between], closes[between - 1] = inside[between], inside[between - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for each row's whole `text`, split at ASCII white space.

    `runs` lists (start, length, period) in words, numbered from 0, by start, then period. `collapsed` is the text without the words
    that follow the first period of any run, its words joined by single spaces. A null or blank text has no words, no runs and an
    empty `collapsed`. Repeated or null doc_ids are handled row by row. Other columns are ignored. Memory grows with the longest
    stretch of repeated words (about 0.5 kB a word), not with the text.
    """
    ship_package(docs.sparkSession)
    width = min_words // min_periods

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = segment(batch.column(1))
            found: dict[int, list] = {}
            for begin, end in zip(*(x.tolist() for x in repeated_stretches(words.hash, words.first, width, min_periods))):
                row = int(np.searchsorted(words.first, begin, "right")) - 1
                own = words.data[words.start[begin] : words.end[end - 1]].tobytes().split()
                shift = begin - int(words.first[row])
                found.setdefault(row, []).extend((start + shift, size, period) for start, size, period in runs_of(own, min_words, min_periods))
            collapsed = []
            for row, text in enumerate(batch.column(1)):
                own = text.as_buffer().to_pybytes().split() if text.is_valid else []
                if found.get(row):
                    kept = np.ones(len(own), bool)
                    for start, size, period in found[row]:
                        kept[start + period : start + size] = False
                    own = [own[i] for i in np.flatnonzero(kept).tolist()]
                collapsed.append(b" ".join(own))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(row, [])] for row in range(len(batch))]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column(0), "n_words": words.counts, "runs": pa.array(runs, pa.list_(_RUN)), "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())}
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)
