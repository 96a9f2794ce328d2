"""Session analysis jobs over the action log, the user table and the task table.

Each job takes ``(spark, base_dir, ...)`` where ``base_dir`` holds the shop's Parquet tables, and
returns a DataFrame. Jobs that the shop stores as report tables write their rows (replacing the
task's previous rows) and return what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import reports, sessions
from shoplens.plans.tasks import AnalysisTask, read_task, task_cohort
from shoplens.runtime import table, work_dir
from shoplens.sources.reports import store_task_report

FLAGSHIP_TASK = 1001
COHORT_COLUMNS = [
    "session_id",
    "user_id",
    "age",
    "professional",
    "city",
    "sex",
    "start_time",
    "visit_length",
    "step_length",
]


def _cohort(spark: SparkSession, base_dir: str, task: AnalysisTask) -> DataFrame:
    return task_cohort(table(spark, base_dir, "user_visit_action"), table(spark, base_dir, "user_info"), task)


def _task_actions(spark: SparkSession, base_dir: str, task: AnalysisTask) -> DataFrame:
    return sessions.scan_actions(table(spark, base_dir, "user_visit_action"), task.start_date, task.end_date)


def scan_actions(
    spark: SparkSession, base_dir: str, start_date: str = "2026-03-01", end_date: str = "2026-03-07"
) -> DataFrame:
    """Every action row dated in [start_date, end_date], unchanged, copies included."""
    return sessions.scan_actions(table(spark, base_dir, "user_visit_action"), start_date, end_date)


def session_aggregates(
    spark: SparkSession, base_dir: str, start_date: str = "2026-03-01", end_date: str = "2026-03-31"
) -> DataFrame:
    """One row per session of the date range: user, keywords, categories, start, duration, depth."""
    return sessions.aggregate_sessions(scan_actions(spark, base_dir, start_date, end_date))


def enrich_sessions(
    spark: SparkSession, base_dir: str, start_date: str = "2026-03-01", end_date: str = "2026-03-31"
) -> DataFrame:
    """Sessions of the range with their known user's age, profession, city and sex."""
    rolled = session_aggregates(spark, base_dir, start_date, end_date)
    return sessions.enrich_sessions(rolled, table(spark, base_dir, "user_info")).select(
        "session_id", "user_id", *sessions.USER_ATTRIBUTES, "visit_length", "step_length"
    )


def cohort_sessions(spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK) -> DataFrame:
    """The task's cohort: sessions in its dates whose known user passes all its filters."""
    task = read_task(spark, base_dir, task_id)
    return _cohort(spark, base_dir, task).select(*COHORT_COLUMNS)


def session_stats(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """Flagship report: cohort size and the share of sessions per duration and depth bucket.

    The row is stored in the ``session_aggr_stat`` report table.
    """
    task = read_task(spark, base_dir, task_id)
    stats = sessions.session_stats(_cohort(spark, base_dir, task), task.task_id)
    return store_task_report(spark, stats, "session_aggr_stat", task.task_id, report_dir)


def visit_length_histogram(spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK) -> DataFrame:
    """Cohort sessions per duration bucket, all nine buckets."""
    task = read_task(spark, base_dir, task_id)
    return sessions.visit_length_histogram(_cohort(spark, base_dir, task))


def step_length_histogram(spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK) -> DataFrame:
    """Cohort sessions per depth bucket, all six buckets."""
    task = read_task(spark, base_dir, task_id)
    return sessions.step_length_histogram(_cohort(spark, base_dir, task))


def daily_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session count and bucket shares per log day, over all users.

    A session crossing midnight is rolled up separately on each day, so the roll-up is keyed by
    (date, session_id); the per-day statistics are then one small aggregate.
    """
    actions = table(spark, base_dir, "user_visit_action")
    ts = F.try_to_timestamp(F.col("action_time"), F.lit("yyyy-MM-dd H:mm:ss"))
    per_day = actions.groupBy("date", "session_id").agg(
        F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count_distinct("action_id").alias("step_length")
    )
    per_day = per_day.withColumn(
        "visit_length",
        F.coalesce(F.unix_timestamp("_end") - F.unix_timestamp("_start"), F.lit(0)).cast("bigint"),
    )
    return sessions.ratio_columns(sessions.bucket_counts(per_day, "date"), "date")


def hourly_session_load(
    spark: SparkSession, base_dir: str, start_date: str = "2026-02-01", end_date: str = "2026-04-30"
) -> DataFrame:
    """Sessions starting in each UTC hour of each day: the load behind the sampling quotas."""
    rolled = session_aggregates(spark, base_dir, start_date, end_date).where(F.col("start_time").isNotNull())
    return rolled.groupBy(
        F.date_format("start_time", "yyyy-MM-dd").alias("date"), F.hour("start_time").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("session_count"))


def session_random_extract(
    spark: SparkSession,
    base_dir: str,
    task_id: int = FLAGSHIP_TASK,
    n_per_day: int = 100,
    seed: int = 7,
    report_dir: str | None = None,
) -> DataFrame:
    """A seeded random sample of the cohort, stratified by start day and hour; stored."""
    task = read_task(spark, base_dir, task_id)
    sample = reports.sample_sessions(_cohort(spark, base_dir, task), n_per_day, seed, task.task_id)
    return store_task_report(spark, sample, "session_random_extract", task.task_id, report_dir)


def _details(spark: SparkSession, base_dir: str, task: AnalysisTask) -> DataFrame:
    return reports.session_details(_task_actions(spark, base_dir, task), _cohort(spark, base_dir, task))


def _category_details(spark: SparkSession, base_dir: str, task: AnalysisTask) -> DataFrame:
    """The cohort's distinct actions with just the columns that category reports use."""
    actions = _task_actions(spark, base_dir, task).select(
        "session_id", "action_id", "click_product_id", "click_category_id", "order_category_ids", "pay_category_ids"
    )
    return reports.session_details(actions, _cohort(spark, base_dir, task))


def session_detail_export(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """Every distinct action of the cohort's sessions within the task's dates; stored."""
    task = read_task(spark, base_dir, task_id)
    rows = _details(spark, base_dir, task).select(
        F.lit(task.task_id).cast("bigint").alias("task_id"), *reports.DETAIL_COLUMNS
    )
    return store_task_report(spark, rows, "session_detail", task.task_id, report_dir)


def category_counts(spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK) -> DataFrame:
    """Click, order and pay counts per category over the cohort's actions."""
    task = read_task(spark, base_dir, task_id)
    return reports.category_counts(_category_details(spark, base_dir, task))


def top_categories(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """The cohort's ten most popular categories by clicks, orders, pays; stored."""
    task = read_task(spark, base_dir, task_id)
    top = reports.top_categories(reports.category_counts(_category_details(spark, base_dir, task)), task.task_id)
    return store_task_report(spark, top, "top10_category", task.task_id, report_dir)


def top_category_sessions(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """For each top-ten category, the ten cohort sessions that clicked it most; stored."""
    task = read_task(spark, base_dir, task_id)
    # Both steps read the details, so they are computed once.
    folder = work_dir(spark, "category_details")
    _category_details(spark, base_dir, task).write.parquet(folder)
    details = spark.read.parquet(folder)
    top = reports.top_categories(reports.category_counts(details), task.task_id)
    rows = reports.top_sessions(details, top, task.task_id)
    return store_task_report(spark, rows, "top10_session", task.task_id, report_dir)


def page_split_convert_rate(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """One-step conversion along the task's target page flow, over all sessions in its dates; stored."""
    task = read_task(spark, base_dir, task_id)
    flow = task.page_flow or ()
    rates = reports.page_conversion(spark, _task_actions(spark, base_dir, task), flow, task.task_id)
    return store_task_report(spark, rates, "page_split_convert_rate", task.task_id, report_dir)


def area_top_products(
    spark: SparkSession, base_dir: str, task_id: int = FLAGSHIP_TASK, report_dir: str | None = None
) -> DataFrame:
    """The three most-clicked products per area in the task's dates, with names and status; stored."""
    task = read_task(spark, base_dir, task_id)
    rows = reports.area_top_products(
        _task_actions(spark, base_dir, task),
        table(spark, base_dir, "city_info"),
        table(spark, base_dir, "product_info"),
        task.task_id,
    )
    return store_task_report(spark, rows, "area_top3_product", task.task_id, report_dir)


def task_report_bundle(
    spark: SparkSession,
    base_dir: str,
    task_id: int = FLAGSHIP_TASK,
    n_per_day: int = 100,
    seed: int = 7,
    report_dir: str | None = None,
) -> DataFrame:
    """Run one task end to end and publish its reports as one consistent set.

    The cohort and its session details are computed once and written to the shared folder, which
    cuts their lineage so every report reads them instead of recomputing the roll-up. All report
    tables are written under a fresh run folder; a row in the ``_published`` log, appended last,
    makes the run visible, so readers never see a partial set. Returns the published tables with
    their row counts, read back.
    """
    import uuid

    from shoplens.sources.reports import report_root

    task = read_task(spark, base_dir, task_id)
    root = f"{report_root(spark, report_dir)}/bundles"
    run = uuid.uuid4().hex
    run_dir = f"{root}/task_id={task.task_id}/run={run}"

    cohort_path = f"{run_dir}/_cohort"
    _cohort(spark, base_dir, task).write.parquet(cohort_path)
    cohort = spark.read.parquet(cohort_path)
    detail_rows = reports.session_details(_task_actions(spark, base_dir, task), cohort).select(
        F.lit(task.task_id).cast("bigint").alias("task_id"), *reports.DETAIL_COLUMNS
    )
    detail_rows.write.parquet(f"{run_dir}/session_detail")
    details = spark.read.parquet(f"{run_dir}/session_detail")

    counts = reports.category_counts(details)
    top = reports.top_categories(counts, task.task_id)
    top.write.parquet(f"{run_dir}/top10_category")
    top = spark.read.parquet(f"{run_dir}/top10_category")
    outputs = {
        "session_aggr_stat": sessions.session_stats(cohort, task.task_id),
        "session_random_extract": reports.sample_sessions(cohort, n_per_day, seed, task.task_id),
        "top10_session": reports.top_sessions(details, top, task.task_id),
        "page_split_convert_rate": reports.page_conversion(
            spark, _task_actions(spark, base_dir, task), task.page_flow or (), task.task_id
        ),
        "area_top3_product": reports.area_top_products(
            _task_actions(spark, base_dir, task),
            table(spark, base_dir, "city_info"),
            table(spark, base_dir, "product_info"),
            task.task_id,
        ),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{run_dir}/{name}")
    published = spark.createDataFrame([(task.task_id, run)], "task_id bigint, run string").withColumn(
        "published_at", F.current_timestamp()
    )
    published.coalesce(1).write.mode("append").parquet(f"{root}/_published")

    names = ["session_aggr_stat", "session_random_extract", "session_detail", "top10_category", "top10_session",
             "page_split_convert_rate", "area_top3_product"]
    parts = [
        spark.read.parquet(f"{run_dir}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(task.task_id).cast("bigint").alias("task_id"), F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase funnel per log day: sessions with any action, and those that searched, clicked a
    product, ordered and paid on that day.

    One aggregate by (date, session) with map-side combining, then one small aggregate by date.
    """
    actions = table(spark, base_dir, "user_visit_action")
    per_session = actions.groupBy("date", "session_id").agg(
        F.max((F.col("search_keyword").isNotNull() & (F.col("search_keyword") != "")).cast("int")).alias("searched"),
        F.max(F.col("click_product_id").isNotNull().cast("int")).alias("clicked"),
        F.max(F.col("order_category_ids").isNotNull().cast("int")).alias("ordered"),
        F.max(F.col("pay_category_ids").isNotNull().cast("int")).alias("paid"),
    )
    return per_session.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("searched") == 1).alias("searched"),
        F.count_if(F.col("clicked") == 1).alias("clicked"),
        F.count_if(F.col("ordered") == 1).alias("ordered"),
        F.count_if(F.col("paid") == 1).alias("paid"),
    )
