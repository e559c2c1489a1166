"""Scalar column expressions: null-safe division, venue recoding, seed parsing and rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or either side is null.

    A zero denominator gives null rather than an error, NaN or infinity, so that means over
    games skip the undefined games.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def flip_venue(venue: Column | str) -> Column:
    """The loser's venue code for a winner's venue code: H gives A, A gives H, N gives N.

    The match is exact; any other spelling, and null, give null.
    """
    v = F.col(venue) if isinstance(venue, str) else venue
    return (
        F.when(v == F.lit("H"), F.lit("A"))
        .when(v == F.lit("A"), F.lit("H"))
        .when(v == F.lit("N"), F.lit("N"))
    )


def seed_number(seed: Column | str) -> Column:
    """The first run of ASCII digits of a tournament seed as an integer; 'X16a' gives 16.

    A seed without any digit fails the job with an error that shows the seed.
    """
    s = F.col(seed) if isinstance(seed, str) else seed
    digits = F.regexp_extract(s, r"([0-9]+)", 1)
    return F.when(digits != F.lit(""), digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("tournament seed holds no digit: '"), F.coalesce(s, F.lit("null")), F.lit("'")))
    ).cast("int")


def _clear_negative_zero(c: Column) -> Column:
    return c + F.lit(0.0)


def round_half_even(c: Column | str, scale: int = 0, pre_round: int | None = None) -> Column:
    """Round to `scale` decimals with ties to even, as numpy does: rint(x * 10^scale) / 10^scale.

    `pre_round` first rounds the scaled value to that many decimals, so that a mean whose
    summation order leaves it a hair off an exact tie still rounds as the tie. Negative zero
    is returned as zero.
    """
    x = F.col(c) if isinstance(c, str) else c
    scaled = x.cast("double") * F.lit(float(10**scale)) if scale else x.cast("double")
    if pre_round is not None:
        scaled = F.round(scaled, pre_round)
    out = F.rint(scaled)
    if scale:
        out = out / F.lit(float(10**scale))
    return _clear_negative_zero(out)


def round_whole(c: Column | str) -> Column:
    """A mean rounded to a whole number (after rounding to six decimals), as an integer."""
    return round_half_even(c, 0, pre_round=6).cast("int")


def round_3dp(c: Column | str, pre_round: bool = False) -> Column:
    """A fraction rounded half to even to three decimals.

    With `pre_round`, the value times 1000 is first rounded to six decimals; that is used for
    means of ratios, whose last bits depend on summation order.
    """
    return round_half_even(c, 3, pre_round=6 if pre_round else None)
