"""Task loading and validation against the stored task table, including its malformed rows."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from shoplens.functions.params import extract_task_params, product_status
from shoplens.plans import session_jobs
from shoplens.plans.tasks import TaskError, parse_task, read_task
from shoplens.sources.reports import read_task_report, store_task_report


def test_valid_tasks_parse(spark, sf0001):
    t = read_task(spark, sf0001, 1001)
    assert (t.start_date, t.end_date, t.start_age, t.end_age, t.page_flow) == ("2026-03-01", "2026-03-31", 10, 50, (1, 2, 3, 4))
    assert read_task(spark, sf0001, 1004).professionals == ("engineer", "teacher")
    assert read_task(spark, sf0001, 1013).sexes == ("male",)  # first array element only
    empty = read_task(spark, sf0001, 1009)
    assert empty.sexes is None and empty.cities is None  # empty arrays: no filter
    assert read_task(spark, sf0001, 1012).page_flow == (5, 6, 7, 8, 9, 10)


@pytest.mark.parametrize("task_id", [1010, 1011, 1014, 1015, 999999])
def test_bad_tasks_fail(spark, sf0001, task_id):
    with pytest.raises(TaskError):
        session_jobs.cohort_sessions(spark, sf0001, task_id)


def test_reversed_dates_give_empty_cohort(spark, sf0001):
    assert session_jobs.cohort_sessions(spark, sf0001, 1008).count() == 0
    stats = session_jobs.session_stats(spark, sf0001, 1008).collect()
    assert len(stats) == 1 and stats[0].session_count == 0


def test_one_page_flow_has_no_steps(spark, sf0001):
    assert session_jobs.page_split_convert_rate(spark, sf0001, 1017).count() == 0
    steps = [r.step for r in session_jobs.page_split_convert_rate(spark, sf0001, 1018).orderBy("step_no").collect()]
    assert steps == ["3_3", "3_4"]


def test_odd_ids_match_nothing_and_an_unused_flow_is_not_read():
    row = {"task_id": 1, "params_valid": True, "start_date": "2026-03-01", "end_date": "2026-03-02"}
    row |= dict.fromkeys(["start_age", "end_age", "professionals", "cities", "sex", "keywords"])
    task = parse_task(row | {"category_ids": "1,2,", "target_page_flow": "1,x"})
    assert task.category_ids == (1, 2, -1)
    with pytest.raises(TaskError):
        _ = task.page_flow


def test_an_empty_report_replaces_a_full_one(spark, tmp_path):
    schema = "task_id bigint, n bigint"
    first = store_task_report(spark, spark.createDataFrame([(1, 5)], schema), "t", 1, str(tmp_path))
    second = store_task_report(spark, spark.createDataFrame([], schema), "t", 1, str(tmp_path))
    assert (first.count(), second.count()) == (1, 0)
    assert read_task_report(spark, schema, "t", 1, str(tmp_path)).count() == 0


def test_text_around_an_object_makes_it_malformed(spark):
    # Deliberately malformed parameters, made up for the test.
    texts = ['{"product_status":1}', ' {"product_status": "0", "x": [1]} ', '{"product_status":1} x', '{"product_status":1}]', '{"product_status":1},{}', "[1]", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "task_param string")
    assert [r[0] for r in rows.select(product_status(F.col("task_param"))).collect()] == [1, 0] + [None] * 6
    assert [r.params_valid for r in extract_task_params(rows).collect()] == [True, True] + [False] * 6
