"""Named tables in the session catalog: register DataFrames or typed rows, and read them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def catalog_table(
    spark: SparkSession, name: str, rows: Sequence[tuple] | None = None, schema: str | None = None
) -> DataFrame:
    """With ``rows`` and ``schema``, register them as temporary view ``name``; then return the
    table ``name`` (a temporary view or a catalog table)."""
    if rows is not None:
        if schema is None:
            raise ValueError("rows need a schema")
        spark.createDataFrame(list(rows), schema).createOrReplaceTempView(name)
    return spark.table(name)


def register_table(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL as temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df
