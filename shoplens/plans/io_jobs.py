"""Import and export jobs: Avro product files and JSON user documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.runtime import table, work_dir
from shoplens.sources import files
from shoplens.sources.schemas import PRODUCT_AVRO_SCHEMA

# Every field of the exported product record defaults to the text "null".
PRODUCT_DEFAULTS = {"product_id": "null", "company_name": "null", "product_info": "null", "direction": "null"}
USER_DOCUMENT_SCHEMA = "id bigint, name string, address string"


def avro_product_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export products as Avro records of four required strings and read them back."""
    folder = out_dir or work_dir(spark, "product_avro")
    products = table(spark, base_dir, "product_info").select(
        F.col("product_id").cast("string").alias("product_id"), F.col("extend_info").alias("product_info")
    )
    files.write_avro(products, folder, PRODUCT_AVRO_SCHEMA, PRODUCT_DEFAULTS)
    return files.read_avro(spark, folder, PRODUCT_AVRO_SCHEMA)


def load_user_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export users as JSON documents (id, name, address; null fields omitted) and read the
    collection back under a declared schema."""
    folder = out_dir or work_dir(spark, "user_documents")
    users = table(spark, base_dir, "user_info").select(
        F.col("user_id").alias("id"), "name", F.col("city").alias("address")
    )
    files.write_documents(users, folder)
    return files.read_documents(spark, folder, USER_DOCUMENT_SCHEMA)
