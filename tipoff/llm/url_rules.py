"""Allow and block rules for URLs, looked up in a trie of reversed host labels and path segments.

`www.example.org/en/12` walks org, example, www; at each host with rules it also walks the path's
segments. A rule's last segment may be the beginning of the URL's. The longest matching rule decides, so
an exception inside a blocked site, or the other way round, needs no ordering.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.session import ship_package

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)

#: Most characters of rules that are sent to the executors.
MOST_RULE_TEXT = 256_000_000


class Rule(NamedTuple):
    host: str  #: matches this host and its subdomains
    path: str  #: matches paths that begin with it
    verdict: str  #: allow or block


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both are empty without `://`."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleTrie:
    """Nodes are dictionaries: labels of the host from its end, then "/" to the path's segments."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("/", {})
            *whole, last = rule.path.split("/")
            for segment in whole:
                node = node.setdefault(segment, {})
            ends = node.setdefault("/", {})  # beginnings of the last segment
            old = ends.get(last)
            ends[last] = rule if old is None or rule.verdict == "block" else old

    def match(self, host: str, path: str) -> Rule | None:
        """The rule with the most host labels, then the longest path. Of equal rules, a block wins."""
        best, node = None, self.root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            below = node.get("/")
            for segment in segments:
                if below is None:
                    break
                ends = below.get("/", {})
                fits = [x for x in ends if segment.startswith(x)]
                if fits:
                    rule = ends[max(fits, key=len)]
                    if best is None or len(rule.host) + len(rule.path) > len(best.host) + len(best.path):
                        best = rule
                below = below.get(segment)
        return best


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row; `default` is the verdict where no rule matches.

    A null url or one without `://` has an empty host and path and matches nothing. Rows with repeated or null
    page_id are judged one by one. Other columns are ignored. Rules are broadcast; more than
    `MOST_RULE_TEXT` characters of them are refused.
    """
    if sum(len(r.host) + len(r.path) for r in rules) > MOST_RULE_TEXT:
        raise ValueError("too many rules to broadcast; split them by top-level domain")
    spark = pages.sparkSession
    ship_package(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [split_url(x) for x in batch.column(1).to_pylist()]
            found = [trie.value.match(*x) for x in parts]
            columns = {"page_id": batch.column(0), "host": [x for x, _ in parts], "path": [x for _, x in parts]}
            columns["rule"] = pa.array([r and r.host + r.path for r in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns | {"verdict": [r.verdict if r else default for r in found]})

    return pages.select("page_id", "url").mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")
