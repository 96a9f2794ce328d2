"""Jobs on what shoppers look for, buy and come back for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, behaviour, recommend, search
from shoplens.runtime import table


def product_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten products whose names match best, for every keyword that shoppers typed."""
    typed = table(spark, base_dir, "user_visit_action").where("search_keyword <> ''").select("search_keyword")
    return search.search_products(typed, table(spark, base_dir, "product_info"), table(spark, base_dir, "seg_dictionary"))


def product_copurchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each pair of products is paid for in one session, and how far beyond chance."""
    return baskets.frequent_pairs(baskets.baskets(table(spark, base_dir, "user_visit_action")))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products of the catalogue for each user who clicked or bought any, none of which the user has bought."""
    seen = recommend.interactions(table(spark, base_dir, "user_visit_action"))
    catalogue = table(spark, base_dir, "product_info").select("product_id", "product_name")
    known = seen.join(catalogue.select("product_id"), "product_id", "left_semi")
    return recommend.recommend(known).join(catalogue, "product_id").select("user_id", "rank", "product_id", "product_name", "score")


def search_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many searches for each keyword lead to a click, an order or a payment before the next search."""
    return behaviour.search_conversion(table(spark, base_dir, "user_visit_action"))


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users first seen on each day come back on each later day."""
    return behaviour.user_retention(table(spark, base_dir, "user_visit_action"))


def customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """How recently, how often and how much every buyer bought, scored from 1 to 5."""
    return behaviour.customer_value(table(spark, base_dir, "user_visit_action"))


def unpaid_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products that each user ordered but didn't pay for afterwards."""
    return behaviour.unpaid_orders(table(spark, base_dir, "user_visit_action"), table(spark, base_dir, "product_info"))
