"""Report tables: each run of a task's report is kept whole, and a log names the newest.

A run writes its rows to a folder of its own and then adds a line to the log, which makes them the task's rows. Earlier runs
stay readable for those who still use them. A repeated run replaces the task's rows as a whole, also by none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.runtime import shared_root

PUBLISHED = "task_id bigint, run string, published_at timestamp"


def report_root(spark: SparkSession, report_dir: str | None = None) -> str:
    return (report_dir or f"{shared_root(spark)}/shoplens/reports").rstrip("/")


def store_task_report(
    spark: SparkSession, df: DataFrame, table_name: str, task_id: int, report_dir: str | None = None
) -> DataFrame:
    """Store ``df`` as the task's rows of ``table_name``; return what this run stored."""
    path, run = f"{report_root(spark, report_dir)}/{table_name}", uuid.uuid4().hex
    df.write.parquet(f"{path}/run={run}")
    entry = spark.createDataFrame([(task_id, run)], "task_id bigint, run string")
    entry.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{path}/_published")
    return spark.read.schema(df.schema).parquet(f"{path}/run={run}")


def read_task_report(
    spark: SparkSession, schema: str, table_name: str, task_id: int, report_dir: str | None = None
) -> DataFrame:
    """The newest rows of a task in ``table_name``. Raises ``LookupError`` if no run of the task was stored."""
    path = f"{report_root(spark, report_dir)}/{table_name}"
    log = spark.read.schema(PUBLISHED).parquet(f"{path}/_published").where(F.col("task_id") == task_id)
    newest = log.orderBy(F.desc("published_at")).first()
    if newest is None:
        raise LookupError(f"task {task_id} has no rows in {table_name}")
    return spark.read.schema(schema).parquet(f"{path}/run={newest.run}")
