"""Keyed merges that produce the next version of a stored table.

Each is a set operation (anti join + union, or union + aggregate), so a whole delta merges in one
plan. Deltas are reduced by key first, so a key repeated inside one delta yields one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upsert_replace(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus every ``delta`` row.

    Merging the same delta twice gives the same table.
    """
    keys = list(keys)
    kept = target.join(delta.select(*keys), keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def upsert_add(target: DataFrame, delta: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Add ``delta``'s measure to the stored one; new keys start at the delta."""
    keys = list(keys)
    both = target.select(*keys, measure).unionByName(delta.select(*keys, measure))
    return both.groupBy(*keys).agg(F.sum(measure).cast("bigint").alias(measure))


def replace_groups(target: DataFrame, delta: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Replace all rows of every group present in ``delta``; other groups stay as stored."""
    group_keys = list(group_keys)
    touched = delta.select(*group_keys).distinct()
    kept = target.join(touched, group_keys, "left_anti").select(*target.columns)
    return kept.unionByName(delta.select(*target.columns))


def insert_absent(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert ``delta`` rows whose key is not stored; stored rows are never overwritten."""
    keys = list(keys)
    new = delta.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def delete_rows(target: DataFrame, keys_df: DataFrame | None = None, keys: Sequence[str] = (), predicate: Column | None = None) -> DataFrame:
    """Remove rows whose key appears in ``keys_df``, or for which ``predicate`` is true."""
    out = target
    if keys_df is not None:
        out = out.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")
    if predicate is not None:
        out = out.where(~F.coalesce(predicate, F.lit(False)))
    return out.select(*target.columns)


def add_to_set(
    target: DataFrame, updates: DataFrame, on: str, column: str, order_by: str, update_seq: str = "seq", value: str = "value"
) -> DataFrame:
    """For each update (ordered by ``update_seq``), append its value to ``column`` of the first row
    (lowest ``order_by``) whose ``on`` equals the update's, unless already present.

    Null arrays count as empty; rows never updated keep their array (null stays null).
    """
    first = (
        target.where(F.col(on).isNotNull())
        .withColumn("_rn", F.row_number().over(Window.partitionBy(on).orderBy(order_by)))
        .where(F.col("_rn") == 1)
        .select(on, order_by)
    )
    hits = updates.join(first, on)
    added = hits.groupBy(order_by).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(update_seq).alias("s"), F.col(value).alias("v")))),
            lambda x: x["v"],
        ).alias("_added")
    )
    merged = target.join(added, order_by, "left")
    combined = F.array_distinct(F.concat(F.coalesce(F.col(column), F.array().cast("array<string>")), F.col("_added")))
    return merged.withColumn(column, F.when(F.col("_added").isNull(), F.col(column)).otherwise(combined)).drop("_added")
