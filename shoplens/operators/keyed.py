"""Analytics over a key-value store's change log, one row per command ordered by a unique ``seq``.

Instead of replaying commands one by one, each structure's final state is computed for all keys
at once with grouping and window functions partitioned by key (or key and member), so the log
is shuffled once by key and every key is processed in parallel.

Key prefixes tell the structure: ``cache:`` strings, ``views:`` counters, ``recent:`` lists,
``tags:`` sets, ``profile:`` hashes, ``rank:`` sorted sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.runtime import ensure_checkpoint_dir


#: Logged values are added up as decimals, so that a sum doesn't depend on its order. No decimal type holds both 1e-13 and
#: 1e27, so each value goes into the sum of its magnitude: (from, below, type). Beyond the last one, doubles are added.
MAGNITUDES = [(0.0, 1.0, "decimal(38,26)"), (1.0, 1e15, "decimal(38,14)"), (1e15, 1e30, "decimal(38,0)"), (1e30, None, "double")]


def _by_magnitude(value: Column) -> list[Column]:
    """``value`` as one column for each magnitude, all but its own 0; a null value is 0 in all."""
    size, parts = F.abs(value), []
    for low, high, kind in MAGNITUDES:
        inside = (size >= low) if high is None else (size >= low) & (size < high)
        parts.append(F.when(inside, value).otherwise(0.0).cast(kind))
    return parts


def _whole(parts: Sequence[Column]) -> Column:
    """The double that the sums of all magnitudes make, where a missing sum is 0."""
    total = F.lit(0.0)
    for part in reversed(parts):
        total = total + F.coalesce(part.cast("double"), F.lit(0.0))
    return total


def _prefixed(changes: DataFrame, prefix: str, ops: Sequence[str]) -> DataFrame:
    return changes.where(F.col("key").startswith(prefix) & F.col("op").isin(list(ops)))


def running_totals(
    df: DataFrame, key: str, order: Sequence[str], value: str | None, out: str, partitions: int | None = None
) -> DataFrame:
    """Running sum of ``value`` (or running row count when None) per ``key`` in ``order``,
    starting from 0; a null value adds nothing.

    Rows are range-partitioned by (key, order) so one key's rows may span several tasks: each
    task computes local running totals, and the totals of earlier ranges of the same key (one
    row per range and key) are added as an offset. A hot key is therefore spread over many tasks
    instead of being sorted in one.
    """
    measures = [F.lit(1).cast("bigint")] if value is None else _by_magnitude(F.col(value))
    names = [f"_m{i}" for i in range(len(measures))]
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _materialised_ranges(df.repartitionByRange(partitions, key, *order))
    local_w = (
        Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.withColumns({n: F.sum(m).over(local_w) for n, m in zip(names, measures)})
    totals = ranged.groupBy("_range", key).agg(*[F.sum(m).alias(n) for n, m in zip(names, measures)])
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", key, *[F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"{n}_before") for n in names])
    joined = local.join(offsets, ["_range", key])
    sums = [F.col(n) + F.col(f"{n}_before") for n in names]
    result = sums[0] if value is None else _whole(sums)
    return joined.withColumn(out, result).drop("_range", *names, *[f"{n}_before" for n in names])


def latest_state(changes: DataFrame) -> DataFrame:
    """Current value of every ``cache:`` key after its sets and deletes, with the value it replaced.

    Keys whose last set-or-del is a del are absent. ``previous_value`` is the value just before
    the last set (null when the key did not exist then).
    """
    rows = _prefixed(changes, "cache:", ["set", "del"])
    newest_first = Window.partitionBy("key").orderBy(F.col("seq").desc())
    # Only the last two commands of a key matter; the literal cut runs per map task.
    last_two = rows.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= 2)
    cmd = F.struct("op", "value", "seq")
    pairs = last_two.groupBy("key").agg(
        F.max(F.when(F.col("_rn") == 1, cmd)).alias("_last"), F.max(F.when(F.col("_rn") == 2, cmd)).alias("_prev")
    )
    return pairs.where(F.col("_last.op") == "set").select(
        "key",
        F.col("_last.value").alias("value"),
        F.when(F.col("_prev.op") == "set", F.col("_prev.value")).alias("previous_value"),
        F.col("_last.seq").alias("last_seq"),
    )


def live_records(changes: DataFrame, as_of: str) -> DataFrame:
    """``cache:`` keys alive at ``as_of`` with their value and whole seconds left (-1: no expiry).

    Commands at or before ``as_of`` apply in seq order; a key whose expiry has passed by a
    command's time is gone before that command runs. Only commands after a key's last ``set``
    matter: each of them (expire, persist) sets the expiry, so the key dies at the first later
    command whose predecessor's expiry is at or before its time, or at a ``del``.
    """
    ref = F.to_timestamp(F.lit(as_of))
    rows = _prefixed(changes, "cache:", ["set", "del", "expire", "persist"]).where(F.col("ts") <= ref)
    # The last set of each key is an aggregate (combined map-side, so a hot key is cheap); only
    # the commands from it on are ordered per key.
    last_set = rows.where(F.col("op") == "set").groupBy("key").agg(
        F.max(F.struct("seq", "value")).alias("_set")
    )
    segment = rows.join(last_set, "key").where(F.col("seq") >= F.col("_set.seq"))
    assigned = F.when(F.col("op").isin("set", "expire"), F.col("expires_at"))
    ordered = Window.partitionBy("key").orderBy("seq")
    steps = segment.select(
        "key",
        "seq",
        "ts",
        "op",
        "_set",
        assigned.alias("_expiry"),
        F.lag(assigned).over(ordered).alias("_prev_expiry"),
    )
    after_set = F.col("seq") > F.col("_set.seq")
    kills = after_set & ((F.col("op") == "del") | (F.col("_prev_expiry") <= F.col("ts")))
    state = steps.groupBy("key").agg(
        F.first("_set.value").alias("value"),
        F.max(F.when(kills, 1)).alias("_killed"),
        F.max_by("_expiry", "seq").alias("_expiry"),
    )
    alive = F.col("_killed").isNull() & (F.col("_expiry").isNull() | (F.col("_expiry") > ref))
    ttl = F.floor((F.unix_micros("_expiry") - F.unix_micros(ref)) / F.lit(1_000_000)).cast("bigint")
    return state.where(alive).select(
        "key", "value", F.when(F.col("_expiry").isNull(), F.lit(-1).cast("bigint")).otherwise(ttl).alias("ttl_seconds")
    )


def running_counters(changes: DataFrame) -> DataFrame:
    """Balance of each counter after every signed increment, starting from 0."""
    rows = changes.where(F.col("op") == "incr").select("seq", "key", F.col("value").alias("delta"))
    return running_totals(rows, "key", ["seq"], "delta", "balance").select("seq", "key", "delta", "balance")


def recent_items(changes: DataFrame, start: int = 0, stop: int = 9) -> DataFrame:
    """Newest-first slice [start, stop] of each list key; negative positions count from the end.

    List lengths are a grouped count. When both positions count from the same end, only the
    first ``|position| + 1`` items from that end are ranked, a literal cut that Spark applies
    per map task before the shuffle, so a very long list is never sorted whole.
    """
    rows = changes.where(F.col("op") == "push").select("key", "member", "seq")
    lengths = rows.groupBy("key").agg(F.count(F.lit(1)).alias("list_length"))
    if start >= 0 and stop >= 0:
        newest = Window.partitionBy("key").orderBy(F.col("seq").desc())
        near = rows.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= stop + 1)
        sliced = near.join(lengths, "key").withColumn("position", (F.col("_rn") - 1).cast("bigint"))
    elif start < 0 and stop < 0:
        oldest = Window.partitionBy("key").orderBy(F.col("seq").asc())
        near = rows.withColumn("_rn", F.row_number().over(oldest)).where(F.col("_rn") <= -start)
        sliced = near.join(lengths, "key").withColumn("position", (F.col("list_length") - F.col("_rn")).cast("bigint"))
    else:
        newest = Window.partitionBy("key").orderBy(F.col("seq").desc())
        ranked = rows.withColumn("_rn", F.row_number().over(newest))
        sliced = ranked.join(lengths, "key").withColumn("position", (F.col("_rn") - 1).cast("bigint"))
    length = F.col("list_length")
    lo = F.greatest(F.lit(start) if start >= 0 else length + F.lit(start), F.lit(0))
    hi = F.least(F.lit(stop) if stop >= 0 else length + F.lit(stop), length - 1)
    return sliced.where(F.col("position").between(lo, hi)).select("key", "position", "member", "list_length")


def group_members(changes: DataFrame) -> DataFrame:
    """Members currently in each set (latest add-or-rem is an add) and the set's size."""
    rows = changes.where(F.col("op").isin("add", "rem"))
    last = rows.groupBy("key", "member").agg(F.max_by("op", "seq").alias("_op"))
    present = last.where(F.col("_op") == "add").select("key", "member")
    sizes = present.groupBy("key").agg(F.count(F.lit(1)).alias("set_size"))
    return present.join(sizes, "key").select("key", "member", "set_size")


def _materialised_ranges(ranged: DataFrame) -> DataFrame:
    """Tag each row with its range partition and write the result to the checkpoint folder.

    Range bounds come from sampling, so two evaluations of the same plan could cut the ranges
    differently; both uses of the range id must read one materialised copy.
    """
    ensure_checkpoint_dir(ranged.sparkSession)
    return ranged.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def next_key_pairs(members: DataFrame, partitions: int | None = None) -> DataFrame:
    """Pairs each set key with the next one in key order: a default comparison list.

    The distinct keys are range-partitioned and sorted, so each task pairs the keys of its own
    range; the last key of a range is paired with the first key of the next non-empty range,
    found from one row per range. No task sees all keys.
    """
    partitions = partitions or int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _materialised_ranges(members.select("key").distinct().repartitionByRange(partitions, "key"))
    local = keys.withColumn("right_key", F.lead("key").over(Window.partitionBy("_range").orderBy("key")))
    firsts = keys.groupBy("_range").agg(F.min("key").alias("_first"))
    # One row per range (at most ``partitions`` rows): the first key of the following range.
    following = firsts.select(
        "_range", F.lead("_first").over(Window.orderBy("_range")).alias("_next_first")
    )
    joined = local.join(F.broadcast(following), "_range", "left")
    right = F.coalesce(F.col("right_key"), F.col("_next_first"))
    return joined.where(right.isNotNull()).select(F.col("key").alias("left_key"), right.alias("right_key"))


def compare_groups(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each (left_key, right_key) pair, every member of either set with in_left / in_right.

    Members compare exactly, a null member included (it equals a null member of the other set).

    Intersection: both true; union: all rows of the pair; difference: in_left only.
    """
    m = members.select("key", "member")
    left = pairs.join(m.withColumnRenamed("key", "left_key"), "left_key").select(
        "left_key", "right_key", "member", F.lit(True).alias("in_left")
    )
    right = pairs.join(m.withColumnRenamed("key", "right_key"), "right_key").select(
        "left_key", "right_key", "member", F.lit(True).alias("in_right")
    )
    l, r = left.alias("l"), right.alias("r")
    cond = (
        (F.col("l.left_key") == F.col("r.left_key"))
        & (F.col("l.right_key") == F.col("r.right_key"))
        & F.col("l.member").eqNullSafe(F.col("r.member"))
    )
    both = l.join(r, cond, "full")
    return both.select(
        F.coalesce("l.left_key", "r.left_key").alias("left_key"),
        F.coalesce("l.right_key", "r.right_key").alias("right_key"),
        F.when(F.col("l.left_key").isNotNull(), F.col("l.member")).otherwise(F.col("r.member")).alias("member"),
        F.coalesce("l.in_left", F.lit(False)).alias("in_left"),
        F.coalesce("r.in_right", F.lit(False)).alias("in_right"),
    )


def merge_profiles(changes: DataFrame) -> DataFrame:
    """Present fields of each hash (latest hset-or-hdel is an hset) with their value and field count."""
    rows = changes.where(F.col("op").isin("hset", "hdel"))
    last = rows.groupBy("key", F.col("member").alias("field")).agg(
        F.max_by(F.struct("op", "value"), "seq").alias("_last")
    )
    present = last.where(F.col("_last.op") == "hset").select("key", "field", F.col("_last.value").alias("value"))
    counts = present.groupBy("key").agg(F.count(F.lit(1)).alias("field_count"))
    return present.join(counts, "key").select("key", "field", "value", "field_count")


def _same_member(df: DataFrame, key: str, member: str):
    """Join condition on key and member, where a null member matches a null member."""
    return (df["key"] == F.col(key)) & df["member"].eqNullSafe(F.col(member))


def sorted_set_scores(changes: DataFrame) -> DataFrame:
    """Score of every present (key, member) of the sorted sets.

    Only commands after the member's last zrem count. The score is the last remaining zadd plus
    the later zincr values, or the sum of the remaining zincr values when there is no zadd.
    Equivalently: the member's last reset (zadd or zrem) fixes the base (the zadd's value, or 0
    after a zrem) and the zincr values after it are added. Both steps are aggregates with
    map-side combining, so a member with a very long history is never sorted in one task.
    """
    rows = changes.where(F.col("op").isin("zadd", "zincr", "zrem")).where(
        (F.col("op") == "zrem") | F.col("value").isNotNull()
    )
    is_reset = F.col("op").isin("zadd", "zrem")
    resets = rows.groupBy("key", "member").agg(
        F.max(F.when(is_reset, F.struct(F.col("seq"), F.col("op"), F.col("value")))).alias("_reset"),
    )
    incr = rows.where(F.col("op") == "zincr").select("key", "member", "seq", "value")
    reset_seq = resets.select(F.col("key").alias("_k"), F.col("member").alias("_m"), F.col("_reset.seq").alias("_reset_seq"))
    after = incr.join(reset_seq, _same_member(incr, "_k", "_m")).drop("_k", "_m")
    # Increments after the reset, summed as exact decimals so the score (and the rank order)
    # does not depend on the order in which partial sums meet.
    added = (
        after.where(F.col("_reset_seq").isNull() | (F.col("seq") > F.col("_reset_seq")))
        .groupBy("key", "member")
        .agg(F.struct(*[F.sum(part) for part in _by_magnitude(F.col("value"))]).alias("_added"))
    )
    present = (F.col("_reset.op") == "zadd") | F.col("_added").isNotNull()
    added = added.select(F.col("key").alias("_k"), F.col("member").alias("_m"), "_added")
    scored = resets.join(added, _same_member(resets, "_k", "_m"), "left").drop("_k", "_m").where(present)
    base = _by_magnitude(F.when(F.col("_reset.op") == "zadd", F.col("_reset.value")))
    added = [F.coalesce(F.col(f"_added.col{i + 1}"), F.lit(0)) for i in range(len(base))]
    return scored.select("key", "member", _whole([b + a for b, a in zip(base, added)]).alias("score"))


def leaderboard(scores: DataFrame) -> DataFrame:
    """0-based rank by score then member (a null member last) within each key, and the key's
    member count. Ranks are running counts over key ranges, so a key with very many members is
    ranked by many tasks."""
    ordered = scores.withColumn("_member_order", F.coalesce(F.col("member").isNull().cast("int"), F.lit(0)))
    ranked = running_totals(ordered, "key", ["score", "_member_order", "member"], None, "_position")
    counts = scores.groupBy("key").agg(F.count(F.lit(1)).alias("member_count"))
    return ranked.join(counts, "key").select(
        "key", "member", "score", (F.col("_position") - 1).cast("bigint").alias("rank"), "member_count"
    )


def leaderboard_top(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest scores of each key (ties by member), position 0-based."""
    w = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("member").asc_nulls_last())
    ranked = scores.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.select("key", (F.col("_rn") - 1).cast("bigint").alias("position"), "member", "score")


def score_range_counts(scores: DataFrame, min_score: float, max_score: float) -> DataFrame:
    """Per key: present members and how many score inside [min_score, max_score]."""
    return scores.groupBy("key").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.count_if(F.col("score").between(F.lit(min_score), F.lit(max_score))).alias("in_range_count"),
    )


def pairs_frame(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "left_key string, right_key string")
