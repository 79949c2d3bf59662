"""Scalar column expressions: rounding, binning, NULL filling, day keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ladle import schemas

# Cooking-time bins: (label, lowest minute, highest minute), both bounds
# inclusive; any other value, NULL included, falls to the default label.
COOKING_BINS: tuple[tuple[int, int, int], ...] = ((1, 10, 40), (2, 41, 80), (3, 81, 120))
COOKING_BIN_DEFAULT = 4


def round_half_up(col: Column | str, scale: int) -> Column:
    """Round a decimal to ``scale`` places, ties away from zero.

    Spark's ``round`` on decimals is HALF_UP (1.005 -> 1.01, -1.005 -> -1.01);
    ``bround`` would round ties to even and is deliberately not used.
    """
    return F.round(F.col(col) if isinstance(col, str) else col, scale)


def cooking_bin(
    col: Column | str,
    bins: Sequence[tuple[int, float, float]] = COOKING_BINS,
    default: int = COOKING_BIN_DEFAULT,
) -> Column:
    """Label a value with the first inclusive range that holds it.

    The ranges need not be contiguous: a decimal such as 40.5 between two
    ranges, NULL, and anything outside all ranges get ``default``.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for label, lo, hi in bins:
        cond = c.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)).cast(T.IntegerType())


def fill_null(col: Column | str, value) -> Column:
    """Replace NULL by ``value``, keeping the column's type."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(value))


def day_key(ts: Column | str) -> Column:
    """Calendar day of a wall-clock timestamp as ``yyyyMMdd`` text (NULL stays NULL)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyyMMdd")


def order_instant_micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a wall-clock time read as UTC, in any session time zone."""
    since = (F.col(ts) if isinstance(ts, str) else ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("interval second").cast(T.DecimalType(20, 6)) * 1_000_000).cast("bigint")


def mean_from_sum(total: Column, count: Column) -> Column:
    """Mean of 2-decimal values from their sum and count, exactly as ``avg`` gives it.

    Spark's ``avg`` of a decimal(23,2) column is the exact quotient rounded
    half away from zero to 6 places.  The sum is cut into a multiple of the
    count, which divides without a rest, and a remainder below the count,
    whose quotient Spark keeps to 20 places.  The true mean of n values in
    cents lies at least 1 / (2e6 n) from any 6-place tie, more than that
    division's rounding error while n < 1e13, so rounding to 6 places gives
    ``avg``'s result for sums of any size.  The 6-place mean is then rounded
    half away from zero to 2 places: decimal(24,2).  NULL when ``count`` is 0
    or NULL.
    """
    n = F.nullif(count, F.lit(0)).cast(T.DecimalType(18, 0))
    whole_sum = total.cast(T.DecimalType(38, 2))
    rest = (whole_sum % n).cast(T.DecimalType(20, 2))
    whole = ((whole_sum - rest) / n).cast(T.DecimalType(25, 0))
    six = (whole + (rest / n).cast(T.DecimalType(8, 6))).cast(schemas.AVG_DISCOUNT_INNER)
    return F.round(six, 2).cast(schemas.AVG_DISCOUNT)
