"""Message topics: the ad-click topic as a stream, and publishing keyed text messages.

Offline the topic is a folder of Parquet files with the topic's columns; with a Kafka connector
on the classpath the same columns come from ``read_kafka``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schemas import AD_CLICK_MESSAGE


def read_message_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the topic's Parquet messages at ``path``, one file or a folder of files, with the declared schema."""
    reader = spark.readStream.schema(AD_CLICK_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a plain path for a folder; a pattern, here with the path as its only match, may also be a file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic and decode string keys and values into the message columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("published_at"),
    )


def publish_files(messages: DataFrame, folder: str) -> None:
    """Write ``msg_key`` / ``msg_value`` messages to a folder. The write replaces the folder as one
    job commit, so a retried publish leaves each message once."""
    messages.select("msg_key", "msg_value").write.mode("overwrite").parquet(folder)


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish to Kafka with acknowledgement by all in-sync replicas and idempotent producers."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("topic", topic)
        .save()
    )
