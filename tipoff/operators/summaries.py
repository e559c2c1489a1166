"""Distribution summaries: histograms, 2-D bin counts, box-plot statistics and column profiles.

These are the tables behind the charts a reader would draw; they are computed on the cluster
and come back as small DataFrames, never as raw rows.

Equal-width bins: per group, lo and hi are the minimum and maximum of the non-null values
(widened to lo - 0.5 and hi + 0.5 when equal); x falls in bin
min(floor(N * (x - lo) / (hi - lo)), N - 1), numbered from 0, and bin i spans
lo + i * (hi - lo) / N to the next edge. The position N * (x - lo) / (hi - lo) is rounded to
nine decimals before the floor, so values on an edge fall as in exact arithmetic.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.session import checkpointed

# Fence factor of box-plot whiskers, in inter-quartile ranges.
WHISKER_IQR = 1.5
# Ranges that a group's values are cut into when its exact quartiles are looked up.
VALUE_RANGES = 64
# Relative rank error of approximate percentiles is 1 / accuracy.
APPROX_PERCENTILE_ACCURACY = 10000
# Relative standard deviation of distinct-count sketches; 2% is four deviations away.
APPROX_DISTINCT_RSD = 0.005


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def bin_ranges(df: DataFrame, value: str, group_cols: list[str], prefix: str = "") -> DataFrame:
    """Per group: `{prefix}lo` and `{prefix}hi`, the widened range of the non-null values."""
    x = _c(value).cast("double")
    stats = df.where(x.isNotNull()).groupBy(*group_cols).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    equal = F.col("_lo") == F.col("_hi")
    return stats.select(
        *group_cols,
        F.when(equal, F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo")).alias(f"{prefix}lo"),
        F.when(equal, F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi")).alias(f"{prefix}hi"),
    )


# Decimals kept of a value's scaled position before taking its bin. A value that lies on a bin
# edge in exact arithmetic (common for standardized whole numbers) can land a few units in the
# last place below the edge; rounding the position first puts it in the bin exact arithmetic
# gives, whatever order the engine summed in.
BIN_POSITION_DECIMALS = 9


def bin_index(x: Column, lo: Column, hi: Column, n_bins: int) -> Column:
    """The equal-width bin of x (null for a null x)."""
    position = F.lit(float(n_bins)) * (x.cast("double") - lo) / (hi - lo)
    raw = F.floor(F.round(position, BIN_POSITION_DECIMALS))
    # least() would skip a null and put a missing value in the last bin.
    return F.when(raw.isNotNull(), F.least(raw, F.lit(n_bins - 1))).cast("int")


def bin_edges(bin_col: Column, lo: Column, hi: Column, n_bins: int) -> tuple[Column, Column]:
    return (
        lo + bin_col * (hi - lo) / F.lit(float(n_bins)),
        lo + (bin_col + F.lit(1)) * (hi - lo) / F.lit(float(n_bins)),
    )


def histogram(df: DataFrame, value: str, group_cols: list[str], n_bins: int = 20) -> DataFrame:
    """(groups..., bin, lo, hi, count): every bin of every group with a value, empty ones as 0.

    Groups are few (a season, or a season and column): their ranges, one row each, are broadcast, so no raw row is
    shuffled. The bin grid is generated from them, not by
    joining with a bin table. With no group columns the whole table is one group.
    """
    if not group_cols:
        return histogram(df.withColumn("_group", F.lit(0)), value, ["_group"], n_bins).drop("_group")
    ranges = bin_ranges(df, value, group_cols)
    x = _c(value).cast("double")
    counts = (
        df.where(x.isNotNull())
        .select(*group_cols, x.alias("_x"))
        .join(F.broadcast(ranges), on=group_cols, how="inner")
        .select(*group_cols, bin_index(F.col("_x"), F.col("lo"), F.col("hi"), n_bins).alias("bin"))
        .groupBy(*group_cols, "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select(*group_cols, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    lo, hi = bin_edges(F.col("bin"), F.col("lo"), F.col("hi"), n_bins)
    return (
        grid.join(counts, on=[*group_cols, "bin"], how="left")
        .select(
            *group_cols,
            F.col("bin").cast("int").alias("bin"),
            lo.alias("lo"),
            hi.alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def joint_histogram(
    df: DataFrame, x: str, y: str, group_cols: list[str], n_bins: int = 20
) -> DataFrame:
    """(groups..., x_bin, y_bin, count): non-empty 2-D bins; rows with a null x or y skipped.

    Each axis is cut by its own range within the group. Groups are few, so their ranges are broadcast.
    """
    xs, ys = _c(x).cast("double"), _c(y).cast("double")
    ranges = df.groupBy(*group_cols).agg(F.min(xs).alias("x_lo"), F.max(xs).alias("x_hi"), F.min(ys).alias("y_lo"), F.max(ys).alias("y_hi"))
    widened = {}
    for axis in "xy":
        lo, hi = F.col(f"{axis}_lo"), F.col(f"{axis}_hi")
        widened |= {f"{axis}_lo": F.when(lo == hi, lo - 0.5).otherwise(lo), f"{axis}_hi": F.when(lo == hi, hi + 0.5).otherwise(hi)}
    binned = (
        df.where(_c(x).isNotNull() & _c(y).isNotNull())
        .select(*group_cols, xs.alias("_x"), ys.alias("_y"))
        .join(F.broadcast(ranges.withColumns(widened)), on=group_cols, how="inner")
    )
    return (
        binned.select(
            *group_cols,
            bin_index(F.col("_x"), F.col("x_lo"), F.col("x_hi"), n_bins).alias("x_bin"),
            bin_index(F.col("_y"), F.col("y_lo"), F.col("y_hi"), n_bins).alias("y_bin"),
        )
        .groupBy(*group_cols, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pair_histograms(df: DataFrame, cols: list[str], group_cols: list[str], n_bins: int = 20) -> DataFrame:
    """(groups..., x_col, y_col, x_bin, y_bin, count) for every ordered pair of different
    columns, plus each column alone (y_col = x_col, y_bin = x_bin); non-empty bins only.

    Each input row yields a fixed number of (pair, bins) rows, one per column pair, which a
    single aggregate counts.
    """
    base = df.select(*group_cols, *[_c(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    binned = base
    for i in range(len(cols)):
        binned = binned.join(F.broadcast(bin_ranges(base, f"_v{i}", group_cols, f"r{i}_")), on=group_cols, how="left")
    bins = [bin_index(F.col(f"_v{i}"), F.col(f"r{i}_lo"), F.col(f"r{i}_hi"), n_bins) for i in range(len(cols))]
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            cells.append(
                F.struct(
                    F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), bins[i].alias("x_bin"), bins[j].alias("y_bin")
                )
            )
    return (
        binned.select(*group_cols, F.inline(F.array(*cells)))
        .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy(*group_cols, "x_col", "y_col", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _stack(df: DataFrame, value_cols: list[str], group_cols: list[str]) -> DataFrame:
    return df.unpivot(group_cols, [_c(v).cast("double").alias(v) for v in value_cols], "column_name", "value")


def _quartiles(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """(groups..., n, q1, median, q3) from `counts` (groups..., _x, _count), one row per distinct value.

    A group's values are cut into `VALUE_RANGES` ranges of about equal size. Running totals over the ranges tell which of them
    hold the wanted positions, and only those are sorted, so no task sorts a whole group.
    """
    shares = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    groups = counts.groupBy(*group_cols).agg(F.sum("_count").alias("n"), F.percentile_approx("_x", shares, APPROX_PERCENTILE_ACCURACY).alias("_cuts"))
    ranged = counts.join(groups, on=group_cols, how="inner").withColumn("_range", F.size(F.filter("_cuts", lambda cut: cut < F.col("_x"))))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*group_cols, "_range").agg(F.sum("_count").alias("_size"), F.first("n").alias("n"))
    starts = starts.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    positions = [F.lit(p) * (F.col("n") - 1) for p in (0.25, 0.5, 0.75)]
    wanted = [edge(p).cast("bigint") for p in positions for edge in (F.floor, F.ceil)]
    inside = lambda start, size: [(w >= F.col(start)) & (w < F.col(start) + F.col(size)) for w in wanted]
    holds_one = reduce(lambda x, y: x | y, inside("_start", "_size"))
    sorted_range = Window.partitionBy(*group_cols, "_range").orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        ranged.drop("n", "_cuts")
        .join(starts.where(holds_one).select(*group_cols, "_range", "_start", "n"), on=[*group_cols, "_range"], how="inner")
        .withColumn("_first", F.col("_start") + F.coalesce(F.sum("_count").over(sorted_range), F.lit(0)))
        .groupBy(*group_cols)
        .agg(F.first("n").alias("n"), *[F.max(F.when(hit, F.col("_x"))).alias(f"_v{i}") for i, hit in enumerate(inside("_first", "_count"))])
    )
    quartiles = []
    for i, (name, position) in enumerate(zip(("q1", "median", "q3"), positions)):
        low, high, part = F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}"), position - F.floor(position)
        quartiles.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    return found.select(*group_cols, "n", *quartiles)


def box_stats(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """(groups..., n, q1, median, q3, whisker_low, whisker_high, outliers) of `value`.

    Quartiles interpolate linearly at position p * (n - 1); whiskers are the furthest values
    within 1.5 inter-quartile ranges of the quartiles; outliers are the values beyond them.
    Nulls are ignored; a group without values, or an empty table, gives no row. `df` is computed
    once: its distinct values and their counts are stored, and everything else reads those.
    """
    x = _c(value).cast("double")
    counts = df.where(x.isNotNull()).groupBy(*group_cols, x.alias("_x")).agg(F.count(F.lit(1)).alias("_count"))
    counts = checkpointed(counts, "value-counts")
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - F.lit(WHISKER_IQR) * iqr
    high_fence = F.col("q3") + F.lit(WHISKER_IQR) * iqr
    kept = ["n", "q1", "median", "q3"]
    beyond = (F.col("_x") < low_fence) | (F.col("_x") > high_fence)
    return (
        counts.join(_quartiles(counts, group_cols), on=group_cols, how="inner")
        .groupBy(*group_cols, *kept)
        .agg(
            F.min(F.when(F.col("_x") >= low_fence, F.col("_x"))).alias("whisker_low"),
            F.max(F.when(F.col("_x") <= high_fence, F.col("_x"))).alias("whisker_high"),
            F.sum(F.when(beyond, F.col("_count")).otherwise(0)).alias("outliers"),
        )
    )


def box_stats_of_columns(df: DataFrame, value_cols: list[str], group_cols: list[str]) -> DataFrame:
    """box_stats per group and column: (groups..., column_name, n, q1, ...)."""
    return box_stats(_stack(df, value_cols, group_cols), "value", [*group_cols, "column_name"])


def approx_quartiles_of_columns(
    df: DataFrame, value_cols: list[str], group_cols: list[str], accuracy: int = APPROX_PERCENTILE_ACCURACY
) -> DataFrame:
    """(groups..., column_name, n, q1, median, q3) with a rank error of at most n / accuracy.

    Each quartile is a value of the group. The sketch has a bounded size, whatever the group
    holds.
    """
    long = _stack(df, value_cols, group_cols).where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.75], accuracy)
    # The sketch rounds positions down. For the lower quartile that can be most of a position too far, so it is
    # taken from above: as the upper quartile of the negated values.
    low = F.percentile_approx(-F.col("value"), 0.75, accuracy)
    return long.groupBy(*group_cols, "column_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), low.alias("_low")).select(
        *group_cols,
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        (-F.col("_low") + 0.0).alias("q1"),
        F.col("_q")[0].alias("median"),
        F.col("_q")[1].alias("q3"),
    )


def column_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, n, mean, sd, min, max) per column: non-null count, mean, population
    deviation and range of the non-null values; all null when a column has none.

    One wide aggregate over the table; its single row is turned into one row per column.
    """
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        x = _c(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"a{i}"),
            F.stddev_pop(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    cells = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"a{i}").alias("mean"),
            F.col(f"s{i}").alias("sd"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*cells)))


def null_profile_of_table(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, row_count, null_count) for every column of one table."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_c(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    cells = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("_rows").cast("bigint").alias("row_count"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
        )
        for i, c in enumerate(df.columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*cells)))


def duplicate_rows_of_table(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count, distinct_rows, repeated) of one table; nulls compare equal."""
    copies = df.groupBy(*map(_c, df.columns)).agg(F.count(F.lit(1)).alias("_copies"))
    rows = F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint")
    return copies.agg(rows.alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"), "row_count", "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated")
    )
