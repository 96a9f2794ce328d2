"""What shoppers do over time: whether searches lead anywhere, who comes back, who buys much and who leaves orders unpaid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.params import whole_numbers
from shoplens.functions.times import parse_action_time, parse_date
from shoplens.operators.relational import with_totals

#: Matches an id list that has a piece between its commas.
SOME_ID = "[^,]"


def valid_day(column: str) -> Column:
    """The date that a text gives as yyyy-MM-dd; null for any other text."""
    return F.when(F.col(column).rlike(r"^\d{4}-\d\d-\d\d$"), parse_date(column))


def search_conversion(actions: DataFrame) -> DataFrame:
    """Per search keyword as typed: its searches, and how many of them led to a click, an order and a payment.

    A search has led to what happens after it in its session and before the next search, whatever that one's keyword. Actions are
    ordered by time, then id; redelivered copies count once, unreadable times not at all.
    """
    steps = {
        "clicked": F.col("click_product_id").isNotNull(),
        "ordered": F.col("order_product_ids").rlike(SOME_ID),
        "paid": F.col("pay_product_ids").rlike(SOME_ID),
    }
    keyword = F.when(F.col("search_keyword") != "", F.col("search_keyword"))
    made = actions.select(
        "session_id",
        parse_action_time("action_time").alias("at"),
        "action_id",
        keyword.alias("search_keyword"),
        *[F.coalesce(test, F.lit(False)).alias(name) for name, test in steps.items()],
    )
    # Other actions than searches and their possible successes change nothing.
    made = made.where("at is not null and (search_keyword is not null or clicked or ordered or paid)").distinct()
    so_far = Window.partitionBy("session_id").orderBy("at", "action_id")
    numbered = made.withColumn("search", F.count("search_keyword").over(so_far)).where("search > 0")
    followed = [F.max(F.col("search_keyword").isNull() & F.col(name)).alias(name) for name in steps]
    searches = numbered.groupBy("session_id", "search").agg(F.max("search_keyword").alias("search_keyword"), *followed)
    return searches.groupBy("search_keyword").agg(
        F.count("*").alias("searches"), *[F.count_if(F.col(name)).alias(name) for name in steps]
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """For the users first seen on each day, how many are active each number of days later.

    A row of the log makes its user active on its ``date``; rows without a user or a valid date don't count.
    """
    active = actions.where("user_id is not null").select("user_id", valid_day("date").alias("day")).where("day is not null").distinct()
    # After ``distinct`` even the busiest user has a row a day at most.
    first = active.withColumn("first_day", F.min("day").over(Window.partitionBy("user_id")))
    counted = first.groupBy("first_day", F.date_diff("day", "first_day").alias("day_offset")).agg(F.count("*").alias("active_users"))
    at_start = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counted.select("first_day", "day_offset", at_start.alias("cohort_size"), "active_users")


def customer_value(actions: DataFrame) -> DataFrame:
    """Every buyer's latest purchase, purchases and items, each with a score from 1 to 5: 1 + 5 * s / N rounded down, where s of
    the N buyers have less.

    Buyers are not ranked one by one: how many have less is worked out for each different value, of which there are few.
    """
    paid = actions.where("user_id is not null and pay_product_ids is not null").select(
        "action_id", "user_id", valid_day("date").alias("day"), F.size(whole_numbers(F.col("pay_product_ids"))).alias("n")
    )
    buyers = paid.where("day is not null and n > 0").distinct().groupBy("user_id").agg(
        F.max("day").alias("last_purchase"), F.count("*").alias("purchases"), F.sum("n").alias("items")
    )
    scored = with_totals(buyers, buyers.agg(F.count("*").alias("_all")))
    names = {"last_purchase": "recency_score", "purchases": "frequency_score", "items": "volume_score"}
    for value, score in names.items():
        below = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        counts = buyers.groupBy(value).agg(F.count("*").alias("_n")).select(value, F.coalesce(F.sum("_n").over(below), F.lit(0)).alias("_less"))
        scored = scored.join(counts, value).withColumn(score, F.expr("int(1 + 5 * _less div _all)")).drop("_less")
    return scored.select("user_id", *names, *names.values())


def unpaid_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Products that users ordered and didn't pay for in the same action or later: open orders and the time of the latest.

    A payment closes all earlier orders of its user and product, in whatever session. Actions are ordered by time, then id.
    """
    made = actions.where("user_id is not null and (order_product_ids is not null or pay_product_ids is not null)")
    made = made.select("action_id", "user_id", parse_action_time("action_time").alias("time"), "order_product_ids", "pay_product_ids")
    made = made.where("time is not null").distinct().withColumn("at", F.struct("time", "action_id"))
    ordered = made.select("user_id", F.explode(whole_numbers(F.col("order_product_ids"))).alias("product_id"), "at")
    paid = made.select("user_id", F.explode(whole_numbers(F.col("pay_product_ids"))).alias("product_id"), "at")
    last_paid = paid.groupBy("user_id", "product_id").agg(F.max("at").alias("paid_at"))
    still_open = ordered.join(last_paid, ["user_id", "product_id"], "left").where("paid_at is null or paid_at < at")
    counted = still_open.groupBy("user_id", "product_id").agg(F.count("*").alias("open_orders"), F.max("at.time").alias("last_order_time"))
    named = counted.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select("user_id", "product_id", "product_name", "open_orders", "last_order_time")
