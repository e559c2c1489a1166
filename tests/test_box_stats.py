"""Box-plot statistics against numpy, with ties, nulls and one group of nearly all rows."""

from __future__ import annotations

import numpy as np
import pytest

from tipoff.operators.summaries import box_stats


def expected(values: list[float]) -> tuple:
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [x for x in values if low <= x <= high]
    return len(values), q1, median, q3, min(inside), max(inside), len(values) - len(inside)


def test_one_outlier(spark):
    df = spark.createDataFrame([(1, float(x)) for x in (1, 2, 3, 4, 100)] + [(1, None), (2, None)], "g int, v double")
    assert [tuple(r) for r in box_stats(df, "v", ["g"]).collect()] == [(1, 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]
    assert box_stats(df.where("false"), "v", ["g"]).collect() == []


def test_equals_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "many": rng.normal(size=4000).round(2).tolist(),
        "one value": [2.5] * 700,
        "single": [7.0],
        "two": [1.0, 2.0],
        "long tail": (1 / rng.random(999)).tolist(),
        "mostly equal": [0.0] * 500 + [1.0, -3.0],
    }
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, v double")
    got = {r[0]: tuple(r)[1:] for r in box_stats(df.repartition(7), "v", ["g"]).collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert got[g] == pytest.approx(expected(values), abs=1e-9), g
