"""Relational database tables over JDBC: parameterised reads and appends of report rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_name: str,
    where: str | None = None,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table; ``where`` is pushed to the database. With ``partition_column`` and
    ``bounds`` the read is split into ``num_partitions`` parallel range queries."""
    query = table_name if where is None else f"(SELECT * FROM {table_name} WHERE {where}) t"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None and bounds is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table_name: str, properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows in batched inserts; each partition commits once. Callers that retry an append
    should first delete the rows of the key they are writing (e.g. the task id)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table_name).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
