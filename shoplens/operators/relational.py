"""General table operators: set operations, counts, ordering, paging and id lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Every distinct row once (nulls compare equal)."""
    return df.distinct()


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` then rows of ``b``, duplicates kept."""
    return a.unionByName(b)


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows found in both."""
    return a.intersect(b)


def subtract_rows(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` not found in ``b``, keeping duplicates among the rest.

    Rows match on ``on`` (default: all of ``a``'s columns) with nulls equal to nulls. This is an
    anti join, unlike ``subtract`` (which removes duplicates) and ``exceptAll`` (which removes
    only as many copies as ``b`` holds).
    """
    cols = list(on or a.columns)
    other = b.select(*cols).distinct()
    cond = [a[c].eqNullSafe(other[c]) for c in cols]
    return a.join(other, cond, "left_anti")


def count_by(df: DataFrame, cols: Sequence[str], name: str = "count") -> DataFrame:
    """Frequency of each value (nulls form their own group)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def total(df: DataFrame, col: Column | str, name: str = "total") -> DataFrame:
    """Global sum; null on empty input."""
    return df.agg(F.sum(col).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Sum per key, with partial sums before the shuffle."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name or col))


def first_rows(df: DataFrame, order: Sequence[Column | str], n: int, position: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order``, optionally numbered 1..n in ``position``."""
    top = df.orderBy(*order).limit(n)
    if position is None:
        return top
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def paginate(df: DataFrame, order: Sequence[Column | str], page: int = 1, size: int = 10, total_name: str = "total") -> DataFrame:
    """Rows at positions (page-1)*size+1 .. page*size in ``order``, each with the table's row count.

    The count is a one-row aggregate joined on a constant key.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    rows = df.orderBy(*order).offset((page - 1) * size).limit(size)
    count = df.agg(F.count(F.lit(1)).alias(total_name)).withColumn("_one", F.lit(1))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(count), "_one").drop("_one")


def sort_with_lookup(ids: DataFrame, attrs: DataFrame, key: str, fields: Sequence[str], position: str = "position") -> DataFrame:
    """Sort a list of ids numerically and fetch fields of their records (null when unknown).

    ``ids`` may repeat values; each element gives one row, numbered 1..n in ascending order. It is a short list, so it is
    sent to the records, which are not shuffled for it.
    """
    wanted = attrs.select(key, *fields).join(F.broadcast(ids.select(key).distinct()), key, "left_semi")
    looked = ids.join(wanted, key, "left")
    w = Window.orderBy(F.col(key).asc_nulls_last())
    return looked.select(F.row_number().over(w).cast("int").alias(position), key, *fields)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of ``totals``, an aggregate of a single row."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one").drop("_one")
