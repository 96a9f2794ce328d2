"""Report shares rounded half up from the exact fraction.

Rounding a binary double gives 0.07 for 3/40; integer arithmetic gives the exact 0.08. For
``places`` decimals: ``floor((2 * 10^places * n + d) / (2 * d)) / 10^places``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2, empty: float | None = 0.0) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals; ``empty`` when the denominator is 0."""
    scale = 10**places
    n = numerator.cast("bigint")
    d = denominator.cast("bigint")
    rounded = F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d)).cast("double") / F.lit(float(scale))
    fallback = F.lit(empty).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(rounded)
