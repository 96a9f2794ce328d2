"""Session-level helpers: where tables live, the time zone and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import schemas


def use_utc(spark: SparkSession) -> None:
    """All shop times are UTC; parse and format them in UTC whatever the session default is."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet`` with its declared schema.

    An explicit schema keeps types stable and avoids a schema-inference pass over the files.
    """
    use_utc(spark)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir``, or else the
    SparkContext's checkpoint directory. Without either there is no folder that all executors are
    known to share, and ``ValueError`` is raised."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root for one run of a job (never reused, never deleted)."""
    return "/".join([shared_root(spark), "shoplens", *parts, uuid.uuid4().hex])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/shoplens/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()
