"""Streams: the final table equals the batch result, with rows arriving out of order over
several batches, and a stopped stream resumes without losing or double-counting rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tipoff import jobs
from tipoff.streaming.games_stream import streaming_season_averages, streaming_win_rates
from tipoff.streaming.rankings_stream import streaming_ranking_snapshot


def _split_into_arrivals(spark, table_path: str, parts: int) -> list[str]:
    """Write the table as `parts` folders of shuffled rows, latest days first (late rows)."""
    root = tempfile.mkdtemp(prefix="tipoff-arrivals-")
    df = spark.read.parquet(table_path).withColumn("_part", (F.rand(7) * parts).cast("int"))
    out = []
    for p in range(parts):
        folder = os.path.join(root, f"part{p}")
        df.where(F.col("_part") == p).drop("_part").orderBy(F.rand(p)).write.parquet(folder)
        out.append(folder)
    return out


def _feed(spark, arrivals: list[str], into: str, upto: int) -> None:
    os.makedirs(into, exist_ok=True)
    for i, folder in enumerate(arrivals[:upto]):
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet"):
                target = os.path.join(into, f"a{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(folder, name), target)


def _resumed(spark, run, table: str, odd: str):
    arrivals = _split_into_arrivals(spark, os.path.join(odd, f"{table}.parquet"), 4)
    source = tempfile.mkdtemp(prefix="tipoff-source-")
    state = tempfile.mkdtemp(prefix="tipoff-state-") + "/s"
    _feed(spark, arrivals, source, 2)
    run(spark, source, state, max_files_per_trigger=1).count()
    _feed(spark, arrivals, source, 4)
    return run(spark, source, state, max_files_per_trigger=1)


def test_season_averages_stream_resumes_and_matches_batch(spark, odd):
    out = _resumed(spark, streaming_season_averages, "games", odd)
    assert_same(out, jobs.STREAMING_SEASON_AVERAGES_SQL, odd)


def test_win_rates_stream_resumes_and_matches_batch(spark, odd):
    out = _resumed(spark, streaming_win_rates, "games", odd)
    assert_same(out, jobs.STREAMING_WIN_RATES_SQL, odd)


def test_ranking_snapshot_stream_resumes_and_matches_batch(spark, odd):
    out = _resumed(spark, streaming_ranking_snapshot, "rankings", odd)
    assert_same(out, jobs.STREAMING_RANKING_SNAPSHOT_SQL, odd)


def test_streaming_jobs_over_whole_tables(spark, odd):
    assert_same(jobs.streaming_season_averages(spark, odd), jobs.STREAMING_SEASON_AVERAGES_SQL, odd)
    assert_same(jobs.streaming_win_rates(spark, odd), jobs.STREAMING_WIN_RATES_SQL, odd)
    assert_same(jobs.streaming_ranking_snapshot(spark, odd), jobs.STREAMING_RANKING_SNAPSHOT_SQL, odd)
