"""File sources and sinks: text logs, Avro container files and JSON document collections."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro data source, addressed by class name so it resolves without the short
# name being registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def write_avro(df: DataFrame, path: str, avro_schema: str, defaults: Mapping[str, str]) -> None:
    """Write Avro container files under ``avro_schema``; null or missing fields get their default.

    ``defaults`` maps every field of the schema to its default text; fields absent from ``df``
    are written as the default.
    """
    cols = [
        F.coalesce(F.col(name).cast("string"), F.lit(default)).alias(name)
        if name in df.columns
        else F.lit(default).alias(name)
        for name, default in defaults.items()
    ]
    df.select(*cols).write.format(AVRO_FORMAT).option("avroSchema", avro_schema).mode("overwrite").save(path)


def read_avro(spark: SparkSession, path: str, avro_schema: str) -> DataFrame:
    """Read Avro container files under a reader schema."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema).load(path)


def write_documents(df: DataFrame, path: str) -> None:
    """Export rows as JSON documents, one per line; null fields are left out of the document."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def read_documents(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON document collection under a declared schema; absent fields are null."""
    return spark.read.schema(schema).json(path)
