"""As-of joins: for each event, the newest fact about the same key at or before the event's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_before(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_time: str,
    fact_time: str,
    ties: Sequence[str] = (),
    within: Column | None = None,
    slice_seconds: int = 600,
) -> DataFrame:
    """``events`` with a struct ``fact``: the row of ``facts`` with the same ``key`` and the latest ``fact_time`` that is not
    after ``event_time``; null if there is none or if ``within``, a condition on the event's columns and ``fact``, fails.

    Of facts with equal times, the one with the greatest ``ties`` counts. Events without a key or a time find nothing.

    Both sides are put in time order together and each event takes the newest fact so far; no event meets each fact. Only
    the rows of one key and one time slice are ordered by one task. What earlier slices leave behind is one fact a slice,
    combined before the shuffle, so a key with very many rows is spread over as many tasks as it has slices.
    """
    rest = [c for c in facts.columns if c not in (key, fact_time, *ties)]
    fact = F.struct(fact_time, *ties, *rest)  # structs compare field by field, so the greatest is the newest
    event = F.struct(*events.columns)
    asked = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), event.alias("_event"))
    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull())
    known = known.select(F.col(key).alias("_key"), F.col(fact_time).alias("_time"), fact.alias("_fact"))
    slice_of = F.floor(F.unix_micros("_time") / F.lit(slice_seconds * 1_000_000))
    rows = asked.unionByName(known, allowMissingColumns=True).withColumn("_slice", slice_of)

    # Rows of equal times belong to one another's range, so an event sees facts of its own instant.
    so_far = Window.partitionBy("_key", "_slice").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("_fact", F.max("_fact").over(so_far)).where(F.col("_event").isNotNull())

    slices = rows.groupBy("_key", "_slice").agg(F.max("_fact").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.withColumn("_last", F.max("_last").over(earlier)).where(F.col("_last").isNotNull())

    found = inside.join(carried, ["_key", "_slice"], "left").select("_event.*", F.coalesce("_fact", "_last").alias("fact"))
    if within is None:
        return found
    return found.withColumn("fact", F.when(within, F.col("fact")))
