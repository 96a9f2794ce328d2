"""Session roll-up, enrichment and the duration / depth statistics.

A session is the set of action rows sharing a ``session_id``. Redelivered copies of an action
share its ``action_id`` and are counted once. Everything here is one ``groupBy`` per result, so the
whole roll-up costs one shuffle by ``session_id`` with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.ratios import half_up_ratio
from shoplens.functions.times import epoch_seconds, parse_action_time

# Session-duration buckets in seconds (label, low, high), inclusive; 0 s is in no bucket.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3),
    ("4s_6s", 4, 6),
    ("7s_9s", 7, 9),
    ("10s_30s", 10, 30),
    ("30s_60s", 31, 60),
    ("1m_3m", 61, 180),
    ("3m_10m", 181, 600),
    ("10m_30m", 601, 1800),
    ("30m", 1801, None),
]
# Session-depth buckets in actions (label, low, high), inclusive.
STEP_BUCKETS = [
    ("1_3", 1, 3),
    ("4_6", 4, 6),
    ("7_9", 7, 9),
    ("10_30", 10, 30),
    ("30_60", 31, 60),
    ("60", 61, None),
]

SESSION_COLUMNS = [
    "session_id",
    "user_id",
    "search_keywords",
    "click_category_ids",
    "start_time",
    "visit_length",
    "step_length",
]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]


def scan_actions(actions: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Action rows whose ``date`` text lies in [start_date, end_date]; pushed to the Parquet scan."""
    return actions.where(F.col("date").between(F.lit(start_date), F.lit(end_date)))


def aggregate_sessions(actions: DataFrame) -> DataFrame:
    """One row per session: user, keywords, clicked categories, start, duration and depth.

    * user_id: smallest non-null user id
    * search_keywords: distinct non-empty keywords as logged, sorted
    * click_category_ids: distinct categories of rows with a clicked product, sorted
    * start_time: earliest readable action time
    * visit_length: seconds from earliest to latest readable time (0 with fewer than two)
    * step_length: distinct action ids
    """
    ts = parse_action_time("action_time")
    keyword = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    clicked = F.when(F.col("click_product_id").isNotNull(), F.col("click_category_id"))
    rolled = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.sort_array(F.collect_set(keyword)).alias("search_keywords"),
        F.sort_array(F.collect_set(clicked)).alias("click_category_ids"),
        F.min(ts).alias("start_time"),
        F.max(ts).alias("_end_time"),
        F.count_distinct("action_id").alias("step_length"),
    )
    visit = F.coalesce(epoch_seconds("_end_time") - epoch_seconds("start_time"), F.lit(0)).cast("bigint")
    return rolled.withColumn("visit_length", visit).select(*SESSION_COLUMNS)


def enrich_sessions(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's age, profession, city and sex; sessions of null or unknown users drop out.

    A plain equi-join: Spark broadcasts the user table when its measured size is under the
    broadcast threshold and otherwise sort-merges, with AQE splitting skewed user keys.
    """
    attrs = users.select("user_id", *USER_ATTRIBUTES)
    return sessions.join(attrs, "user_id", "inner")


def _bucket_predicate(col: str, lo: int, hi: int | None) -> Column:
    c = F.col(col)
    return c >= lo if hi is None else c.between(lo, hi)


def bucket_counts(sessions: DataFrame, *group_cols: str) -> DataFrame:
    """Session count and the count in every duration and depth bucket, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("session_count")]
    aggs += [
        F.count_if(_bucket_predicate("visit_length", lo, hi)).alias(f"visit_{label}")
        for label, lo, hi in VISIT_BUCKETS
    ]
    aggs += [
        F.count_if(_bucket_predicate("step_length", lo, hi)).alias(f"step_{label}")
        for label, lo, hi in STEP_BUCKETS
    ]
    return sessions.groupBy(*group_cols).agg(*aggs)


def ratio_columns(counts: DataFrame, *keep: str) -> DataFrame:
    """Turn bucket counts into shares of session_count, rounded half up to two places."""
    total = F.col("session_count")
    cols = [F.col(k) for k in keep] + [total.cast("bigint").alias("session_count")]
    cols += [
        half_up_ratio(F.col(f"visit_{label}"), total).alias(f"visit_length_{label}_ratio")
        for label, _, _ in VISIT_BUCKETS
    ]
    cols += [
        half_up_ratio(F.col(f"step_{label}"), total).alias(f"step_length_{label}_ratio")
        for label, _, _ in STEP_BUCKETS
    ]
    return counts.select(*cols)


def session_stats(sessions: DataFrame, task_id: int) -> DataFrame:
    """One row: the task id, the session count and the fifteen bucket shares (0.0 when empty)."""
    counts = bucket_counts(sessions).withColumn("task_id", F.lit(task_id).cast("bigint"))
    return ratio_columns(counts, "task_id")


def _histogram(sessions: DataFrame, col: str, buckets) -> DataFrame:
    counts = sessions.agg(
        *[F.count_if(_bucket_predicate(col, lo, hi)).alias(label) for label, lo, hi in buckets]
    )
    return counts.unpivot([], [label for label, _, _ in buckets], "bucket", "session_count").select(
        "bucket", F.col("session_count").cast("bigint")
    )


def visit_length_histogram(sessions: DataFrame) -> DataFrame:
    """Nine rows, one per duration bucket, empty buckets included."""
    return _histogram(sessions, "visit_length", VISIT_BUCKETS)


def step_length_histogram(sessions: DataFrame) -> DataFrame:
    """Six rows, one per depth bucket, empty buckets included."""
    return _histogram(sessions, "step_length", STEP_BUCKETS)
