"""Session roll-up, cohort filters and statistics on small hand-built action logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.functions.ratios import half_up_ratio
from shoplens.operators import sessions
from shoplens.plans.tasks import AnalysisTask, task_cohort

ACTION_SCHEMA = (
    "date string, user_id bigint, session_id string, page_id bigint, action_time string, search_keyword string, "
    "click_category_id bigint, click_product_id bigint, order_category_ids string, order_product_ids string, "
    "pay_category_ids string, pay_product_ids string, city_id bigint, action_id bigint"
)
USER_SCHEMA = "user_id bigint, username string, name string, age int, professional string, city string, sex string"
BASE = datetime(2026, 3, 5, 8, 0, 0)


def action(session, action_id, t, user=1, date="2026-03-05", keyword=None, cat=None, product=None, page=1):
    text = f"{t:%Y-%m-%d} {t.hour}:{t:%M:%S}" if isinstance(t, datetime) else t
    return (date, user, session, page, text, keyword, cat, product, None, None, None, None, 1, action_id)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_duration_and_depth_buckets(spark):
    rows, aid = [], 0
    durations = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    for i, d in enumerate(durations):
        for t in (BASE, BASE + timedelta(seconds=d)):
            aid += 1
            rows.append(action(f"v{i}", aid, t))
    rolled = sessions.aggregate_sessions(actions_df(spark, rows))
    hist = {r.bucket: r.session_count for r in sessions.visit_length_histogram(rolled).collect()}
    assert hist == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2, "3m_10m": 2, "10m_30m": 2, "30m": 1}

    rows = []
    for i, steps in enumerate([1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]):
        for k in range(steps):
            aid += 1
            rows.append(action(f"s{i}", aid, BASE + timedelta(seconds=k)))
    rolled = sessions.aggregate_sessions(actions_df(spark, rows))
    hist = {r.bucket: r.session_count for r in sessions.step_length_histogram(rolled).collect()}
    assert hist == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}
    assert sum(hist.values()) == rolled.count()


def test_rollup_rules(spark):
    rows = [
        action("a", 1, BASE, keyword="tea "),
        action("a", 1, BASE, keyword="tea "),  # a redelivered copy counts once
        action("a", 2, BASE + timedelta(seconds=5), keyword=""),
        action("a", 3, BASE + timedelta(seconds=9), cat=12, product=7),
        action("a", 4, BASE + timedelta(seconds=9), cat=1, product=8),
        action("a", 5, "2026-03-05 24:00:00", cat=99),  # unreadable time, stale category without product
        action("a", 6, "2026-03-05 08:00:07", user=None, keyword="Tea"),
        action("b", 7, "2026-03-05 7:59:59", user=None),
    ]
    out = {r.session_id: r for r in sessions.aggregate_sessions(actions_df(spark, rows)).collect()}
    a = out["a"]
    assert a.user_id == 1
    assert a.search_keywords == ["Tea", "tea "]
    assert a.click_category_ids == [1, 12]
    assert a.start_time == BASE
    assert a.visit_length == 9
    assert a.step_length == 6
    b = out["b"]
    assert b.user_id is None and b.visit_length == 0 and b.step_length == 1
    assert b.start_time == datetime(2026, 3, 5, 7, 59, 59)


def test_cohort_filters(spark):
    users = spark.createDataFrame(
        [
            (1, "u1", "n1", 20, "engineer", "Darmor", "female"),
            (2, "u2", "n2", None, "teacher", "Darmor", "male"),
            (3, "u3", "n3", 60, "engineer", " Loyor", "FEMALE "),
        ],
        USER_SCHEMA,
    )
    rows = [
        action("s1", 1, BASE, user=1, cat=1, product=5),
        action("s2", 2, BASE, user=2, cat=12, product=5),
        action("s3", 3, BASE, user=3),
        action("s4", 4, BASE, user=4),  # unknown user
        action("s5", 5, BASE, user=1, date="2026-03-09"),  # outside the dates
    ]
    acts = actions_df(spark, rows)

    def cohort(**kw):
        task = AnalysisTask(task_id=1, start_date="2026-03-01", end_date="2026-03-07", **kw)
        return sorted(r.session_id for r in task_cohort(acts, users, task).collect())

    assert cohort() == ["s1", "s2", "s3"]
    assert cohort(start_age=10, end_age=30) == ["s1"]
    assert cohort(start_age=10) == ["s1", "s2", "s3"]  # one bound: no age filter, null age passes
    assert cohort(cities=("Darmor",)) == ["s1", "s2"]
    assert cohort(professionals=("engineer", "chef")) == ["s1", "s3"]
    assert cohort(sexes=("female",)) == ["s1"]
    assert cohort(category_ids=(1,)) == ["s1"]  # 1 never matches 12
    assert cohort(category_ids=(12, 3)) == ["s2"]


def test_stats_on_empty_cohort(spark):
    empty = sessions.aggregate_sessions(actions_df(spark, []))
    row = sessions.session_stats(empty, 7).collect()[0]
    assert row.task_id == 7 and row.session_count == 0
    assert all(row[c] == 0.0 for c in row.asDict() if c.endswith("_ratio"))


def test_half_up_ratios(spark):
    df = spark.createDataFrame([(3, 40), (29, 200), (1, 3), (2, 3), (0, 5), (5, 0)], "n long, d long")
    got = [r.r for r in df.select(half_up_ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.08, 0.15, 0.33, 0.67, 0.0, 0.0]
