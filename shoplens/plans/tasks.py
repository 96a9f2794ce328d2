"""Analysis tasks: load one task row, validate its JSON parameters and build its session cohort."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.params import extract_task_params
from shoplens.operators.filters import any_predicate, range_predicate
from shoplens.operators.sessions import aggregate_sessions, enrich_sessions, scan_actions
from shoplens.runtime import table


class TaskError(ValueError):
    """An analysis task that is unknown or whose parameters cannot be used."""


@dataclass(frozen=True)
class AnalysisTask:
    task_id: int
    start_date: str
    end_date: str
    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] | None = None
    cities: tuple[str, ...] | None = None
    sexes: tuple[str, ...] | None = None
    keywords: tuple[str, ...] | None = None
    category_ids: tuple[int, ...] | None = None
    page_flow_text: str | None = None

    @property
    def page_flow(self) -> tuple[int, ...] | None:
        """The target page flow. Only jobs that use it fail if it isn't a list of integers."""
        pieces = _split(self.page_flow_text)
        return None if pieces is None else tuple(_int_or_fail(self.task_id, "targetPageFlow", p) for p in pieces)


def _split(text: str | None) -> tuple[str, ...] | None:
    return None if text is None else tuple(text.split(","))


def _int_or_fail(task_id: int, name: str, text: str | None) -> int | None:
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        raise TaskError(f"task {task_id}: {name} is not an integer: {text!r}") from None


def _category_ids(text: str | None) -> tuple[int, ...] | None:
    """The ids of a comma-joined list. What isn't an id matches no category, as does the id -1 that stands for it."""
    pieces = _split(text)
    return None if pieces is None else tuple(int(p) if re.fullmatch(r"\s*[0-9]{1,18}\s*", p) else -1 for p in pieces)


def parse_task(row: dict) -> AnalysisTask:
    """Validate one task row with extracted parameters (see ``extract_task_params``)."""
    task_id = row["task_id"]
    if not row["params_valid"]:
        raise TaskError(f"task {task_id}: parameters are missing or not a JSON object")
    if row["start_date"] is None or row["end_date"] is None:
        raise TaskError(f"task {task_id}: startDate and endDate are required")
    return AnalysisTask(
        task_id=task_id,
        start_date=row["start_date"],
        end_date=row["end_date"],
        start_age=_int_or_fail(task_id, "startAge", row["start_age"]),
        end_age=_int_or_fail(task_id, "endAge", row["end_age"]),
        professionals=_split(row["professionals"]),
        cities=_split(row["cities"]),
        sexes=_split(row["sex"]),
        keywords=_split(row["keywords"]),
        category_ids=_category_ids(row["category_ids"]),
        page_flow_text=row["target_page_flow"],
    )


def load_task(tasks: DataFrame, task_id: int) -> AnalysisTask:
    """Read one task by id (a single-row lookup) and validate it; unknown ids raise ``TaskError``."""
    rows = extract_task_params(tasks.where(F.col("task_id") == F.lit(task_id))).limit(2).collect()
    if not rows:
        raise TaskError(f"unknown task id {task_id}")
    return parse_task(rows[0].asDict())


def read_task(spark: SparkSession, base_dir: str, task_id: int) -> AnalysisTask:
    return load_task(table(spark, base_dir, "analysis_task"), task_id)


def cohort_predicate(task: AnalysisTask) -> Column:
    """AND of the task's user and session filters; absent parameters fold to true."""
    parts = [
        range_predicate("age", task.start_age, task.end_age),
        any_predicate("professional", task.professionals),
        any_predicate("city", task.cities),
        any_predicate("sex", task.sexes),
        any_predicate("search_keywords", task.keywords, array=True),
        any_predicate("click_category_ids", task.category_ids, array=True),
    ]
    return reduce(lambda a, b: a & b, parts)


def task_cohort(actions: DataFrame, users: DataFrame, task: AnalysisTask) -> DataFrame:
    """Sessions in the task's dates whose known user passes every task filter (all session columns)."""
    sessions = aggregate_sessions(scan_actions(actions, task.start_date, task.end_date))
    return enrich_sessions(sessions, users).where(cohort_predicate(task))
