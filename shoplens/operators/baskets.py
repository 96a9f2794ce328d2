"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.params import whole_numbers
from shoplens.operators.relational import with_totals


def baskets(actions: DataFrame, items: str = "pay_product_ids", basket: str = "session_id") -> DataFrame:
    """(basket, product_id) of every product paid for in a session, each once."""
    return actions.where(F.col(items).isNotNull()).select(basket, F.explode(whole_numbers(F.col(items))).alias("product_id")).distinct()


def frequent_pairs(items: DataFrame, basket: str = "session_id", block: int = 1000) -> DataFrame:
    """Every pair of products that share a basket, with the number of baskets of each and of both, and their lift.

    ``items`` holds distinct (basket, product_id) rows. A basket is cut into blocks of about ``block`` products, and each
    two blocks are paired on their own, so a huge basket spreads over many tasks.
    """
    sizes = items.groupBy(basket).agg(F.count("*").alias("_size"))
    blocks = F.ceil(F.col("_size") / F.lit(block)).cast("int")
    dealt = items.join(sizes, basket).select(
        basket, "product_id", blocks.alias("_blocks"), F.pmod(F.xxhash64("product_id"), blocks).cast("int").alias("_block")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    first = dealt.select(basket, F.col("product_id").alias("product_a"), F.col("_block").alias("_a"), others.alias("_b"))
    second = dealt.select(basket, F.col("product_id").alias("product_b"), F.col("_block").alias("_b"), others.alias("_a"))
    both = first.join(second, [basket, "_a", "_b"]).where("product_a < product_b")
    counted = both.groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both"))

    single = items.groupBy("product_id").agg(F.count("*").alias("_n"))
    for side in ("a", "b"):
        counted = counted.join(single.toDF(f"product_{side}", f"baskets_{side}"), f"product_{side}")
    lift = F.col("baskets_both").cast("double") * F.col("_total") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return with_totals(counted, sizes.agg(F.count("*").alias("_total"))).select(
        "product_a", "product_b", "baskets_a", "baskets_b", "baskets_both", lift.alias("lift")
    )
