"""The per-batch summaries of the win-rate stream merge to the same counts and latest games as
one pass over all rows, whatever the batch split."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.streaming.games_stream import merge_summaries, summarize_games


SCHEMA = "Season int, TeamID bigint, DayNum int, OppID bigint, TeamLoc string, Win int, batch int"


def _made_up_rows(seed: int) -> pd.DataFrame:
    """Made-up team rows: one hot team holds most rows; venues include null and odd codes;
    days and opponents repeat so that rows tie."""
    rng = np.random.default_rng(seed)
    n = 500
    team = np.where(rng.random(n) < 0.7, 7, rng.integers(1, 5, n))
    return pd.DataFrame(
        {
            "Season": rng.choice([2003, 2004], n).astype("int32"),
            "TeamID": team.astype("int64"),
            "DayNum": rng.integers(0, 20, n).astype("int32"),
            "OppID": rng.integers(1, 4, n).astype("int64"),
            "TeamLoc": rng.choice(np.array(["H", "A", "N", None, "h"], dtype=object), n),
            "Win": rng.integers(0, 2, n).astype("int32"),
        }
    )


def _brute(rows: pd.DataFrame, n: int) -> dict:
    out = {}
    for (season, team), g in rows.groupby(["Season", "TeamID"]):
        loc, win = g["TeamLoc"], g["Win"]
        counts = [len(g), int(win.sum())]
        for code in ("H", "A", "N"):
            counts += [int((loc == code).sum()), int(win[loc == code].sum())]
        latest = g.sort_values(["DayNum", "OppID", "Win"], ascending=False).head(n)
        out[(season, team)] = (counts, sorted(zip(latest["DayNum"], latest["OppID"], latest["Win"])))
    return out


def test_batch_summaries_merge_to_one_pass(spark):
    for seed in range(2):
        rows = _made_up_rows(seed)
        want = _brute(rows, 10)
        for batches in (1, 5):
            table = spark.createDataFrame(rows.astype(object).where(rows.notna(), None).assign(batch=np.arange(len(rows)) * batches // len(rows)), SCHEMA)
            parts = [summarize_games(table.where(F.col("batch") == k)) for k in range(batches)]
            got = {}
            for r in merge_summaries(reduce(DataFrame.unionByName, parts)).collect():
                counts = [r.games, r.wins, r.H_games, r.H_wins, r.A_games, r.A_wins, r.N_games, r.N_wins]
                got[(r.Season, r.TeamID)] = (counts, sorted(map(tuple, r.recent)))
            assert got == want, (seed, batches)
