"""Reading corpus tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name``, stored as ``<base_dir>/<name>.parquet`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which all executors and the driver can reach.

    Sessions without that setting may name the folder with ``SparkContext.setCheckpointDir`` instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps then read fixed rows instead of computing them again, and a lost executor takes nothing with it.
    """
    path = shared_folder(df.sparkSession)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df``, written with a column ``row`` that holds a different number for each row, in no particular order."""
    return stored(df.withColumn("row", F.monotonically_increasing_id()))


def limit_batches(spark: SparkSession) -> None:
    """Have this session hand Python functions at most 8 MB of rows at a time.

    Spark's own limit of 64 MB suits narrow rows. A batch of texts exists several times over, in the JVM and in Python, and
    each of an executor's tasks has its own.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def small_side(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` written and marked for a broadcast join if it has at most ``max_rows`` rows, and for a shuffle join if not.

    For narrow tables of ids and numbers, which then stay below 100 MB.
    """
    df = stored(df)
    return F.broadcast(df) if df.count() <= max_rows else df
