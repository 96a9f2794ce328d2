"""Batch reports over a task's sessions and actions: category counts and rankings, top sessions,
page conversion, area top products and the stratified session sample.

Every top-k here filters a ``row_number`` by a literal, which Spark plans as a window group limit:
each map task keeps only its local top k per group before the shuffle, so a hot group never
ships all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.params import product_status, split_ids
from shoplens.functions.ratios import half_up_ratio
from shoplens.functions.times import parse_action_time
from shoplens.runtime import ensure_checkpoint_dir

DETAIL_COLUMNS = [
    "action_id",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]


def session_details(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every distinct action of the given sessions (``actions`` already cut to the date range).

    Redelivered copies are identical rows of the same session, so a ``distinct`` after the semi
    join removes them; when the join is sort-merged its partitioning by session already
    satisfies the distinct, so no second shuffle is needed.
    """
    kept = actions.join(sessions.select("session_id"), "session_id", "left_semi")
    return kept.distinct()


def category_events(details: DataFrame) -> DataFrame:
    """One row per (action, category, kind): a click, and each distinct ordered / paid category."""
    kind = "struct<category_id: bigint, kind: string>"
    empty = F.array().cast(f"array<{kind}>")
    click = F.when(
        F.col("click_product_id").isNotNull() & F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))),
    ).otherwise(empty)

    def listed(col: str, name: str):
        ids = F.array_distinct(split_ids(F.col(col)))
        return F.coalesce(
            F.transform(ids, lambda c: F.struct(c.alias("category_id"), F.lit(name).alias("kind"))), empty
        )

    events = F.concat(click, listed("order_category_ids", "order"), listed("pay_category_ids", "pay"))
    return details.select(F.inline(events))


def category_counts(details: DataFrame) -> DataFrame:
    """Click, order and pay counts per category (categories with at least one of them)."""
    return (
        category_events(details)
        .groupBy("category_id")
        .agg(
            F.count_if(F.col("kind") == "click").alias("click_count"),
            F.count_if(F.col("kind") == "order").alias("order_count"),
            F.count_if(F.col("kind") == "pay").alias("pay_count"),
        )
    )


def category_order() -> list:
    """Clicks, orders, pays descending, then category id."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def rank_categories(counts: DataFrame, n: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` by clicks, orders, pays (descending), then id; keep ``n`` when given."""
    ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*category_order())))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked


def top_categories(counts: DataFrame, task_id: int, n: int = 10) -> DataFrame:
    """The ``n`` most popular categories with task id and rank."""
    top = counts.orderBy(*category_order()).limit(n)
    return rank_categories(top).select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        F.col("rank").cast("int"),
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    )


def top_sessions(details: DataFrame, categories: DataFrame, task_id: int, n: int = 10) -> DataFrame:
    """For each given category, the ``n`` sessions with most clicks on it (ties by session id).

    ``categories`` is a top-k list, so broadcasting it is bounded by k.
    """
    cats = F.broadcast(categories.select(F.col("category_id").alias("click_category_id")).distinct())
    clicks = details.where(F.col("click_product_id").isNotNull()).join(cats, "click_category_id")
    counts = clicks.groupBy("click_category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    w = Window.partitionBy("click_category_id").orderBy(F.col("click_count").desc(), F.col("session_id"))
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(
            F.lit(task_id).cast("bigint").alias("task_id"),
            F.col("click_category_id").alias("category_id"),
            "session_id",
            "click_count",
        )
    )


def page_pair_counts(actions: DataFrame) -> DataFrame:
    """Occurrences of each (page, next page) pair of consecutive actions within a session.

    Actions without a page or readable time are ignored; consecutive means ordered by time, then
    action id. Redelivered copies are adjacent in that order and are skipped in the same window
    pass, so the whole job shuffles once, by session.
    """
    acts = (
        actions.where(F.col("page_id").isNotNull())
        .withColumn("_ts", parse_action_time("action_time"))
        .where(F.col("_ts").isNotNull())
        .select("session_id", "action_id", "page_id", "_ts")
    )
    w = Window.partitionBy("session_id").orderBy("_ts", "action_id")
    unique = acts.withColumn("_prev_id", F.lag("action_id").over(w)).where(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("action_id"))
    )
    paired = unique.withColumn("next_page", F.lead("page_id").over(w)).where(F.col("next_page").isNotNull())
    return paired.groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("pair_count"))


def page_views(actions: DataFrame, page_id: int) -> DataFrame:
    """Distinct actions with a readable time on one page (a one-row count)."""
    acts = actions.where(
        (F.col("page_id") == F.lit(page_id)) & parse_action_time("action_time").isNotNull()
    )
    return acts.agg(F.count_distinct("action_id").alias("views"))


def page_conversion(
    spark: SparkSession, actions: DataFrame, flow: Sequence[int], task_id: int
) -> DataFrame:
    """One-step conversion rates along a page flow.

    Step 1 divides the pair count by the views of the first page, later steps by the previous
    step's pair count; rounded half up to two places, null when the divisor is 0.
    """
    steps = [(i + 1, int(a), int(b)) for i, (a, b) in enumerate(zip(flow, flow[1:]))]
    schema = "step_no int, page_id bigint, next_page bigint"
    if not steps:
        return spark.createDataFrame([], "task_id bigint, step_no int, step string, pair_count bigint, convert_rate double")
    step_df = F.broadcast(spark.createDataFrame(steps, schema))
    counted = step_df.join(page_pair_counts(actions), ["page_id", "next_page"], "left").withColumn(
        "pair_count", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint")
    )
    # Step 0 carries the first page's views, so each step's divisor is the previous row's count.
    views = page_views(actions, flow[0]).select(
        F.lit(0).alias("step_no"),
        F.lit(flow[0]).cast("bigint").alias("page_id"),
        F.lit(None).cast("bigint").alias("next_page"),
        F.col("views").cast("bigint").alias("pair_count"),
    )
    chain = counted.unionByName(views)
    divisor = F.lag("pair_count").over(Window.orderBy("step_no"))
    return (
        chain.withColumn("_divisor", divisor)
        .where(F.col("step_no") >= 1)
        .select(
            F.lit(task_id).cast("bigint").alias("task_id"),
            F.col("step_no").cast("int"),
            F.concat_ws("_", F.col("page_id").cast("string"), F.col("next_page").cast("string")).alias("step"),
            "pair_count",
            half_up_ratio(F.col("pair_count"), F.col("_divisor"), empty=None).alias("convert_rate"),
        )
    )


def area_top_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, task_id: int, n: int = 3
) -> DataFrame:
    """The ``n`` most-clicked products of each area with area level, city list, name and status.

    ``cities`` is the fixed city dimension (tens of rows), so it is broadcast. Clicks in unknown
    cities drop out.
    """
    city = F.broadcast(cities.select("city_id", "city_name", "area", "area_level"))
    clicks = actions.where(F.col("click_product_id").isNotNull()).join(city, "city_id")
    per_product = clicks.groupBy("area", "area_level", F.col("click_product_id").alias("product_id")).agg(
        F.count_distinct("action_id").alias("click_count"),
        F.array_join(F.sort_array(F.collect_set("city_name")), ",").alias("city_infos"),
    )
    w = Window.partitionBy("area").orderBy(F.col("click_count").desc(), F.col("product_id"))
    top = per_product.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    # The top rows (at most n per area of the fixed city dimension) are materialised once in the
    # checkpoint folder; their ids are broadcast to pick the named products while the product
    # table is streamed once, and the few named rows are joined back.
    ensure_checkpoint_dir(top.sparkSession)
    top = top.checkpoint(eager=True)
    named = products.join(F.broadcast(top.select("product_id")), "product_id", "left_semi").select(
        "product_id", "product_name", product_status(F.col("extend_info")).cast("string").alias("product_status")
    )
    joined = top.join(named, "product_id", "left")
    return joined.select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        "area",
        "area_level",
        "product_id",
        "city_infos",
        "click_count",
        "product_name",
        "product_status",
    )


def hour_quotas(hourly: DataFrame, n_per_day: int) -> DataFrame:
    """Split each day's quota min(n_per_day, sessions) over its hours by largest remainder.

    Input: (day, hour, sessions). Each hour gets floor(quota x hour / day); leftover units go to
    the largest remainders, ties to the earlier hour. The table has at most 24 rows per day.
    """
    day = Window.partitionBy("day")
    with_base = (
        hourly.withColumn("_day_total", F.sum("sessions").over(day))
        .withColumn("_quota", F.least(F.lit(n_per_day).cast("bigint"), F.col("_day_total")))
        .withColumn("_scaled", F.col("_quota") * F.col("sessions"))
        .withColumn("_base", F.floor(F.col("_scaled") / F.col("_day_total")).cast("bigint"))
        .withColumn("_rem", F.col("_scaled") - F.col("_base") * F.col("_day_total"))
        .withColumn("_left", F.col("_quota") - F.sum("_base").over(day))
    )
    order = Window.partitionBy("day").orderBy(F.col("_rem").desc(), F.col("hour"))
    return with_base.withColumn(
        "hour_quota",
        F.col("_base") + F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0),
    ).select("day", "hour", "hour_quota")


def sample_sessions(sessions: DataFrame, n_per_day: int, seed: int, task_id: int) -> DataFrame:
    """Stratified random sample of sessions by start day and hour, reproducible from ``seed``.

    Sessions are ordered inside their hour by a seeded 64-bit hash of the session id; the first
    ``hour_quota`` are picked. The literal cut at ``n_per_day`` (no hour's quota exceeds it) lets
    Spark keep only that many per hour on the map side before the shuffle.
    """
    timed = sessions.where(F.col("start_time").isNotNull()).withColumns(
        {"day": F.date_format("start_time", "yyyy-MM-dd"), "hour": F.hour("start_time")}
    )
    hourly = timed.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("sessions"))
    quotas = hour_quotas(hourly, n_per_day)
    w = Window.partitionBy("day", "hour").orderBy(F.xxhash64(F.lit(seed), F.col("session_id")), F.col("session_id"))
    candidates = timed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n_per_day)
    # At most 24 quota rows per day of the range: bounded by the calendar, not the data volume.
    picked = candidates.join(F.broadcast(quotas), ["day", "hour"]).where(F.col("_rn") <= F.col("hour_quota"))
    return picked.select(
        F.lit(task_id).cast("bigint").alias("task_id"),
        "session_id",
        F.date_format("start_time", "yyyy-MM-dd HH:mm:ss").alias("start_time"),
        F.array_join("search_keywords", ",").alias("search_keywords"),
        F.array_join(F.transform("click_category_ids", lambda c: c.cast("string")), ",").alias("click_category_ids"),
    )
