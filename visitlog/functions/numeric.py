"""Numeric expressions for shares of visits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlog.functions.text import _col


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double, null when ``whole`` is 0."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def _float32(c: Column) -> Column:
    # Multiplying by a float 1 keeps the optimizer from folding
    # long -> float -> double into a single long -> double cast, which would
    # skip the rounding to 32 bits once a count exceeds 2^24.
    return c.cast("float") * F.lit(1.0).cast("float")


def percent_float32_text(part: Column | str, whole: Column | str) -> Column:
    """The percentage computed in 32-bit float, as text.

    Both counts become float32, are divided, and the quotient (rounded back to
    float32) is multiplied by a float32 100. The text is the shortest decimal
    that reads back to the same float32 (``75.0``, ``33.333336``), and
    ``NaN`` when ``whole`` is 0.
    """
    part, whole = _col(part), _col(whole)
    quotient = (_float32(part) / _float32(whole)).cast("float")
    value = quotient * F.lit(100.0).cast("float")
    return F.when(whole == 0, F.lit("NaN")).otherwise(value.cast("string"))
