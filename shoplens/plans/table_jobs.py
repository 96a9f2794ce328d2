"""Jobs over the action log and the dimension tables: set operations, counts, orderings,
filters, keyed table maintenance and typing of raw columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import packed
from shoplens.functions.params import extract_task_params as _extract_params
from shoplens.functions.params import product_status as _status
from shoplens.functions.times import add_recency as _add_recency
from shoplens.functions.times import parse_action_time, parse_date
from shoplens.operators import filters, merge, relational, reports, sessions
from shoplens.runtime import table

USER_COLUMNS = ["user_id", "username", "name", "age", "professional", "city", "sex"]


def _actions(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "user_visit_action")


def _unique_actions(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    """The given columns of the action log, one row per action id.

    Redelivered copies are identical, so a ``distinct`` over the action id and the needed columns
    removes them while shuffling only those columns.
    """
    return _actions(spark, base_dir).select("action_id", *cols).distinct()


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "user_info")


def distinct_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct action row once."""
    return relational.distinct_rows(_actions(spark, base_dir))


def union_actions(
    spark: SparkSession,
    base_dir: str,
    range_a: tuple[str, str] = ("2026-03-01", "2026-03-10"),
    range_b: tuple[str, str] = ("2026-03-08", "2026-03-15"),
) -> DataFrame:
    """The rows of two date ranges concatenated, duplicates and overlaps kept."""
    actions = _actions(spark, base_dir)
    return relational.union_all(sessions.scan_actions(actions, *range_a), sessions.scan_actions(actions, *range_b))


def subtract_unknown_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action rows whose user is not in the user table (null users included), copies kept."""
    actions = _actions(spark, base_dir).select("action_id", "user_id")
    known = _users(spark, base_dir).select("user_id")
    return relational.subtract_rows(actions, known, on=["user_id"])


def action_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct actions, sessions, users and days of the action log."""
    return _actions(spark, base_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("action_id").alias("distinct_actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("date").alias("days"),
    )


def earliest_actions(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct actions by readable time, then action id.

    ``dense_rank`` gives copies of an action the same rank, so the ``<= n`` cut keeps every copy
    of the first ``n`` actions; Spark applies it per map partition before the single-partition
    final ranking, and only those few rows are de-duplicated.
    """
    timed = _actions(spark, base_dir).select(
        "action_id", "session_id", parse_action_time("action_time").alias("action_ts"), "page_id"
    ).where(F.col("action_ts").isNotNull())
    order = Window.orderBy("action_ts", "action_id")
    first = timed.withColumn("_rank", F.dense_rank().over(order)).where(F.col("_rank") <= n).drop("_rank").distinct()
    return first.select(
        F.row_number().over(order).cast("int").alias("position"), "action_id", "session_id", "action_ts", "page_id"
    )


def paginate_users(spark: SparkSession, base_dir: str, page: int = 2, size: int = 10) -> DataFrame:
    """One page of users in id order with the total number of users."""
    users = _users(spark, base_dir).select("user_id", "username", "name")
    return relational.paginate(users, [F.col("user_id")], page, size, total_name="total_users")


def sorted_user_names(
    spark: SparkSession, base_dir: str, ids: Sequence[int] = (100033, 100022, 100055, 100011, 100022, 99)
) -> DataFrame:
    """A list of user ids sorted numerically with each one's user name (null when unknown)."""
    id_df = spark.createDataFrame([(int(i),) for i in ids], "user_id bigint")
    return relational.sort_with_lookup(id_df, _users(spark, base_dir), "user_id", ["username"])


def actions_by_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct actions per page (null pages grouped together)."""
    return _actions(spark, base_dir).groupBy("page_id").agg(F.count_distinct("action_id").alias("action_count"))


def pay_items_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of paid product ids over the distinct actions; null when nothing was paid."""
    pieces = F.size(F.filter(F.split(F.col("pay_product_ids"), ","), lambda p: p != ""))
    counted = _unique_actions(spark, base_dir, "pay_product_ids").where(F.col("pay_product_ids").isNotNull()).select(pieces.alias("n"))
    return counted.agg(F.sum(F.when(F.col("n") > 0, F.col("n"))).cast("bigint").alias("paid_items"))


def clicks_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks (distinct actions with a clicked product) per product."""
    clicks = _actions(spark, base_dir).where(F.col("click_product_id").isNotNull())
    return clicks.groupBy(F.col("click_product_id").alias("product_id")).agg(
        F.count_distinct("action_id").alias("click_count")
    )


def category_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category of the whole log ranked by clicks, orders and payments."""
    details = _unique_actions(spark, base_dir, "click_category_id", "click_product_id", "order_category_ids", "pay_category_ids")
    counts = reports.category_counts(details)
    ranked = reports.rank_categories(counts)
    return ranked.select("category_id", "click_count", "order_count", "pay_count", F.col("rank").cast("bigint"))


def filter_age_range(spark: SparkSession, base_dir: str, start_age: int | None = 10, end_age: int | None = 50) -> DataFrame:
    """Users aged within [start_age, end_age]; every user when a bound is missing."""
    return filters.filter_range(_users(spark, base_dir), "age", start_age, end_age)


def filter_sex(spark: SparkSession, base_dir: str, sex: str | None = "female") -> DataFrame:
    """Users whose sex equals ``sex`` exactly; every user when it is None."""
    return filters.filter_equal(_users(spark, base_dir), "sex", sex)


def find_user_by_field(
    spark: SparkSession, base_dir: str, field: str = "city", value=None, first: bool = False
) -> DataFrame:
    """Users whose ``field`` equals ``value`` (null finds nulls); optionally only the lowest id."""
    return filters.find_by(_users(spark, base_dir), field, value, first=first, order_by="user_id")


def sessions_by_category(
    spark: SparkSession,
    base_dir: str,
    start_date: str = "2026-03-01",
    end_date: str = "2026-03-31",
    category_ids: Sequence[int] | None = (1, 2, 3, 12),
) -> DataFrame:
    """Sessions of the range that clicked any listed category (all sessions without a list)."""
    rolled = sessions.aggregate_sessions(sessions.scan_actions(_actions(spark, base_dir), start_date, end_date))
    ids = list(category_ids) if category_ids is not None else None
    return filters.filter_any(rolled, "click_category_ids", ids).select("session_id", "click_category_ids")


def insert_absent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register users seen in the action log but missing from the user table (other columns null)."""
    users = _users(spark, base_dir)
    seen = _actions(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id").distinct()
    delta = seen.select(
        "user_id", *[F.lit(None).cast(dict(users.dtypes)[c]).alias(c) for c in USER_COLUMNS[1:]]
    )
    return merge.insert_absent(users, delta, ["user_id"])


def add_to_set(
    spark: SparkSession,
    base_dir: str,
    updates: Sequence[tuple[str, str]] = (("Darmor", "vip"), ("Darmor", "vip"), ("Loyor", "new"), ("Darmor", "beta"), ("Nowhere", "x")),
) -> DataFrame:
    """Tag the lowest-id user of each given city, in order, without repeating a tag."""
    users = _users(spark, base_dir).select("user_id", "city", F.lit(None).cast("array<string>").alias("tags"))
    upd = spark.createDataFrame(
        [(i, city, tag) for i, (city, tag) in enumerate(updates)], "seq int, city string, value string"
    )
    return merge.add_to_set(users, upd, on="city", column="tags", order_by="user_id").select("user_id", "city", "tags")


def normalize_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The action log typed: dates and times parsed, empty keywords null, id lists as arrays."""
    def id_list(col: str):
        trimmed = F.regexp_replace(F.regexp_replace(F.col(col), "^,", ""), ",$", "")
        return F.when(trimmed != "", F.transform(F.split(trimmed, ","), lambda p: p.try_cast("bigint")))

    return _actions(spark, base_dir).select(
        "action_id",
        parse_date("date").alias("action_date"),
        "user_id",
        "session_id",
        "page_id",
        parse_action_time("action_time").alias("action_ts"),
        F.when(F.col("search_keyword") != "", F.col("search_keyword")).alias("search_keyword"),
        "click_category_id",
        "click_product_id",
        id_list("order_category_ids").alias("order_category_ids"),
        id_list("order_product_ids").alias("order_product_ids"),
        id_list("pay_category_ids").alias("pay_category_ids"),
        id_list("pay_product_ids").alias("pay_product_ids"),
        "city_id",
    )


def add_recency(spark: SparkSession, base_dir: str, as_of: str = "2026-03-31 12:00:00") -> DataFrame:
    """Each distinct action compared with the instant ``as_of``."""
    timed = _unique_actions(spark, base_dir, "action_time").select("action_id", parse_action_time("action_time").alias("t"))
    return _add_recency(timed, "t", as_of).drop("t")


def extract_task_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every task's JSON parameters flattened into named columns."""
    tasks = _extract_params(table(spark, base_dir, "analysis_task"))
    return tasks.select(
        "task_id",
        "params_valid",
        "start_date",
        "end_date",
        "start_age",
        "end_age",
        "professionals",
        "cities",
        "sex",
        "keywords",
        "category_ids",
        "target_page_flow",
    )


def product_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's status read from its JSON extension text."""
    products = table(spark, base_dir, "product_info")
    return products.select("product_id", "product_name", _status(F.col("extend_info")).alias("product_status"))


SESSION_RECORD_FIELDS = {
    "sessionid": "session_id",
    "searchKeywords": "search_keywords",
    "clickCategoryIds": "click_category_ids",
    "visitLength": "visit_length",
    "stepLength": "step_length",
    "startTime": "start_time",
}


def repack_session_records(
    spark: SparkSession, base_dir: str, start_date: str = "2026-03-01", end_date: str = "2026-03-31"
) -> DataFrame:
    """Sessions packed into ``key=value|...`` records, read back into columns, and re-packed by
    setting each field into a template record.

    ``record`` is the packed session; the field columns come from it by the first-match get
    rule; ``repacked`` equals ``record`` when every field round-trips.
    """
    rolled = sessions.aggregate_sessions(sessions.scan_actions(_actions(spark, base_dir), start_date, end_date))
    text_cols = {
        "sessionid": F.col("session_id"),
        "searchKeywords": F.array_join("search_keywords", ","),
        "clickCategoryIds": F.array_join(F.transform("click_category_ids", lambda c: c.cast("string")), ","),
        "visitLength": F.col("visit_length").cast("string"),
        "stepLength": F.col("step_length").cast("string"),
        "startTime": F.date_format("start_time", "yyyy-MM-dd HH:mm:ss"),
    }
    recs = rolled.select("session_id", packed.pack(text_cols).alias("record"))
    got = recs.select(
        "session_id",
        "record",
        *[packed.get_field(F.col("record"), k).alias(f"field_{v}") for k, v in SESSION_RECORD_FIELDS.items()],
    )
    template = packed.pack({k: F.lit("") for k in SESSION_RECORD_FIELDS})
    repacked = packed.set_fields(template, {k: F.col(f"field_{v}") for k, v in SESSION_RECORD_FIELDS.items()})
    return got.withColumn("repacked", repacked)
