"""Plan checks: filters reach the scans, top-k cuts run map-side, no Python in the SQL hot paths,
and results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

from shoplens.operators import reports
from shoplens.plans import keyed_jobs, session_jobs, table_jobs
from shoplens.plans.tasks import read_task
from tests.compare import assert_same_rows


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_date_range_and_user_filters_reach_the_scans(spark, sf001):
    plan = plan_text(session_jobs.cohort_sessions(spark, sf001, 1001))
    assert "LessThanOrEqual(date,2026-03-31)" in plan
    assert "GreaterThanOrEqual(age,10)" in plan and "LessThanOrEqual(age,50)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(table_jobs.clicks_by_product(spark, sf001))
    assert "ReadSchema: struct<click_product_id:bigint,action_id:bigint>" in plan


def test_top_k_cuts_run_before_the_shuffle(spark, sf001):
    task = read_task(spark, sf001, 1001)
    cohort = session_jobs._cohort(spark, sf001, task)
    for df in [
        reports.sample_sessions(cohort, 100, 7, 1001),
        table_jobs.earliest_actions(spark, sf001),
        keyed_jobs.leaderboard_top(spark, sf001),
        keyed_jobs.latest_state(spark, sf001),
    ]:
        plan = plan_text(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_sql_jobs(spark, sf001):
    for df in [
        session_jobs.session_stats(spark, sf001),
        session_jobs.category_counts(spark, sf001),
        keyed_jobs.leaderboard(spark, sf001),
        table_jobs.category_ranking(spark, sf001),
    ]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partition_count(spark, sf001):
    jobs = [session_jobs.cohort_sessions, session_jobs.top_category_sessions, keyed_jobs.leaderboard, keyed_jobs.running_counters]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [job(spark, sf001).toPandas() for job in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = [job(spark, sf001).toPandas() for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for job, a, b in zip(jobs, few, many):
        assert_same_rows(a, b, job.__name__)
