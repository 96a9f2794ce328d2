"""Row filters whose absent parameters disable them.

Each builder returns a boolean Column; ``None`` parameters give ``lit(True)``, so Catalyst folds
the predicate away instead of evaluating it per row. Null values never match (a null in a
``where`` drops the row).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def range_predicate(col: Column | str, lo: int | None, hi: int | None) -> Column:
    """Inclusive range, applied only when both bounds are given; a null value then fails."""
    if lo is None or hi is None:
        return F.lit(True)
    return _c(col).between(F.lit(lo), F.lit(hi))


def any_predicate(col: Column | str, values: Sequence | None, array: bool = False) -> Column:
    """Some element (or the value) equals some wanted value, exactly. No values: every row passes."""
    if not values:
        return F.lit(True)
    c = _c(col)
    if array:
        wanted = F.array(*[F.lit(v) for v in values])
        return F.coalesce(F.arrays_overlap(c, wanted), F.lit(False))
    return c.isin(list(values))


def equal_predicate(col: Column | str, value) -> Column:
    """Exact equality; ``None`` means no filter."""
    if value is None:
        return F.lit(True)
    return _c(col) == F.lit(value)


def filter_range(df: DataFrame, col: str, lo: int | None, hi: int | None) -> DataFrame:
    return df.where(range_predicate(col, lo, hi))


def filter_any(df: DataFrame, col: str, values: Sequence | None) -> DataFrame:
    is_array = df.schema[col].dataType.typeName() == "array"
    return df.where(any_predicate(col, values, array=is_array))


def filter_equal(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(equal_predicate(col, value))


def find_by(df: DataFrame, col: str, value, first: bool = False, order_by: str | None = None) -> DataFrame:
    """Rows whose ``col`` equals ``value`` where null equals null; ``first`` keeps the lowest ``order_by``."""
    out = df.where(F.col(col).eqNullSafe(F.lit(value)))
    if first:
        out = out.orderBy(F.col(order_by or df.columns[0]).asc_nulls_last()).limit(1)
    return out
