"""Numeric helpers: missing values, whole units and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slack that stops binary floating point from losing a whole unit:
# floor(0.29 * 100) would otherwise be 28.
EPS = 1e-9


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def clean_double(col: Column | str) -> Column:
    """A double with NaN and infinities turned into null."""
    c = _c(col).cast("double")
    return F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast("double")).otherwise(c)


def whole_floor(col: Column | str) -> Column:
    """Round down to a whole number; values within 1e-9 below one count as it."""
    return F.floor(_c(col) + F.lit(EPS)).cast("long")


def whole_ceil(col: Column | str) -> Column:
    """Round up to a whole number; values within 1e-9 above one count as it."""
    return F.ceil(_c(col) - F.lit(EPS)).cast("long")


def round_to(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero.

    The scaled value is nudged by 1e-9 so a half-way point written in binary
    just below it still rounds up, as it would in decimal.
    """
    c = _c(col)
    scale = float(10 ** places)
    scaled = c * F.lit(scale)
    nudged = F.when(scaled >= 0, F.floor(scaled + F.lit(0.5 + EPS))).otherwise(F.ceil(scaled - F.lit(0.5 + EPS)))
    return (nudged / F.lit(scale)).cast("double")
