"""Ad-click analytics: message parsing, per-user counts, the blacklist, accepted clicks and the
ad reports. Each transform works on a batch DataFrame, so the same code serves a batch job and
each micro-batch of the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.times import parse_action_time
from shoplens.operators.asof import newest_before
from shoplens.operators.relational import with_totals

CLICK_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "event_time",
    "date",
    "province",
    "city",
    "user_id",
    "ad_id",
    "published_at",
]
MESSAGE_ID = ["kafka_partition", "kafka_offset"]
USER_AD_KEY = ["date", "user_id", "ad_id"]
STAT_KEY = ["date", "province", "city", "ad_id"]
PROVINCE_KEY = ["date", "province"]
INTEGER = r"^[+-]?[0-9]+$"


def _fields(value: Column) -> Column:
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.split(trimmed, r"\s+")


def _integer(piece: Column) -> Column:
    return F.when(piece.rlike(INTEGER), piece.try_cast("bigint"))


def _epoch_millis(piece: Column) -> Column:
    """An integer of milliseconds between the years 1 and 9999; others are no time that a click can have."""
    millis = _integer(piece)
    return F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), millis)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``msg_value`` into typed fields and flag malformed messages.

    A value trimmed and split at runs of white space must give five fields: event epoch millis,
    province, city, user id and ad id, the first, fourth and fifth integers. Adds the click
    columns and ``well_formed``.
    """
    # Exploding an array of one element keeps the split a column of its own. Else a filter on the fields would be pushed
    # below it and split the message again for each of its conditions.
    split = messages.select("*", F.explode(F.array(_fields(F.col("msg_value")))).alias("_fields"))
    parts = F.col("_fields")
    typed = split.withColumns(
        {"_millis": _epoch_millis(F.get(parts, 0)), "_user": _integer(F.get(parts, 3)), "_ad": _integer(F.get(parts, 4))}
    )
    well_formed = (
        (F.size(parts) == 5)
        & F.col("_millis").isNotNull()
        & F.col("_user").isNotNull()
        & F.col("_ad").isNotNull()
        & (F.col("msg_value") != "")
    )
    event_time = F.timestamp_millis(F.col("_millis"))
    return typed.withColumns(
        {
            "well_formed": F.coalesce(well_formed, F.lit(False)),
            "event_time": event_time,
            "date": F.date_format(event_time, "yyyy-MM-dd"),
            "province": F.get(parts, 1),
            "city": F.get(parts, 2),
            "user_id": F.col("_user"),
            "ad_id": F.col("_ad"),
        }
    ).drop("_fields", "_millis", "_user", "_ad")


def clicks_of(parsed: DataFrame) -> DataFrame:
    """Well-formed parsed messages as clicks."""
    return parsed.where(F.col("well_formed")).select(*CLICK_COLUMNS)


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """Malformed messages with their partition, offset and raw value."""
    return parsed.where(~F.col("well_formed")).select("kafka_partition", "kafka_offset", "msg_value", "published_at")


def ingest_clicks(messages: DataFrame) -> DataFrame:
    """Distinct well-formed clicks: a redelivered message (same partition and offset) counts once.

    Redelivered copies are identical rows, so a plain ``distinct`` removes them; it runs as a hash
    aggregate with map-side de-duplication (``dropDuplicates`` on two keys would need a sort-based
    aggregate to carry the text columns).
    """
    return clicks_of(parse_messages(messages)).distinct()


def user_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, user, ad)."""
    return clicks.groupBy(*USER_AD_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def blacklist(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users whose clicks on one ad in one day reach ``threshold``, listed at the threshold-th click.

    Clicks of a (date, user, ad) group are ordered by event time, partition and offset. The
    ``row_number <= threshold`` cut is planned as a window group limit, so a hot group ships at
    most ``threshold`` rows per map task to its reducer.
    """
    w = Window.partitionBy(*USER_AD_KEY).orderBy("event_time", "kafka_partition", "kafka_offset")
    ranked = clicks.select(*USER_AD_KEY, "event_time", "kafka_partition", "kafka_offset").withColumn(
        "_rn", F.row_number().over(w)
    )
    reached = ranked.where(F.col("_rn") <= threshold).where(F.col("_rn") == threshold)
    return reached.groupBy("user_id").agg(F.min("event_time").alias("blacklisted_at"))


def accepted_clicks(clicks: DataFrame, listed: DataFrame) -> DataFrame:
    """Drop the clicks of listed users made strictly after they were listed."""
    joined = clicks.join(listed.select("user_id", "blacklisted_at"), "user_id", "left")
    keep = F.col("blacklisted_at").isNull() | (F.col("event_time") <= F.col("blacklisted_at"))
    return joined.where(keep).select(*CLICK_COLUMNS)


def ad_stats(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, province, city, ad)."""
    return clicks.groupBy(*STAT_KEY).agg(F.count(F.lit(1)).alias("click_count"))


def province_top(stats: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ads per (date, province), summed over cities; ties by ad id."""
    per_ad = stats.groupBy("date", "province", "ad_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    w = Window.partitionBy(*PROVINCE_KEY).orderBy(F.col("click_count").desc(), F.col("ad_id"))
    return (
        per_ad.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("date", "province", "ad_id", "click_count")
    )


def click_trend(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC minute of event time, keyed by date, two-digit hour and minute."""
    t = F.col("event_time")
    return clicks.groupBy(
        F.date_format(t, "yyyy-MM-dd").alias("date"),
        F.date_format(t, "HH").alias("hour"),
        F.date_format(t, "mm").alias("minute"),
        "ad_id",
    ).agg(F.count(F.lit(1)).alias("click_count"))


def recent_trend(trend: DataFrame, horizon: int = 60) -> DataFrame:
    """The rows of a click trend in its newest minute and the ``horizon`` - 1 minutes before it, across midnight if need be."""
    if horizon < 1:
        raise ValueError("the horizon must be at least a minute")
    minute = F.to_timestamp(F.concat_ws(":", F.concat_ws(" ", "date", "hour"), "minute"), "yyyy-MM-dd HH:mm")
    newest = trend.agg(F.max(minute).alias("_newest"))
    recent = with_totals(trend, newest).where(minute > F.col("_newest") - F.make_interval(mins=F.lit(horizon)))
    return recent.drop("_newest")


def purchases(actions: DataFrame) -> DataFrame:
    """(action_id, user_id, purchase_time) of every action of a known user that pays for something; copies count once."""
    paid = actions.where(F.col("user_id").isNotNull() & F.col("pay_product_ids").rlike("[^,]"))
    made = paid.select("action_id", "user_id", parse_action_time("action_time").alias("purchase_time"))
    return made.where(F.col("purchase_time").isNotNull()).distinct()


def attribute_purchases(made: DataFrame, clicks: DataFrame, window_hours: int = 24) -> DataFrame:
    """Credit each purchase to the ad that its buyer clicked last, at most ``window_hours`` before.

    Both ends of that time count. Of clicks at the same time, the one with the higher partition and offset is the last.
    A purchase without such a click has no ad.
    """
    last = clicks.select("user_id", "event_time", *MESSAGE_ID, "ad_id")
    recent = F.unix_millis("purchase_time") - F.unix_millis("fact.event_time") <= window_hours * 3_600_000
    credited = newest_before(made, last, "user_id", "purchase_time", "event_time", MESSAGE_ID, recent)
    return credited.select(
        "action_id", "user_id", "purchase_time", F.col("fact.ad_id").alias("ad_id"), F.col("fact.event_time").alias("click_time")
    )


def reach(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per (date, ad) with a HyperLogLog++ sketch (relative error ~rsd)."""
    return clicks.groupBy("date", "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def to_messages(clicks: DataFrame) -> DataFrame:
    """Render clicks as keyed text messages: key the user id, value the five space-separated fields."""
    millis = F.unix_millis(F.col("event_time"))
    value = F.concat_ws(
        " ",
        millis.cast("string"),
        F.col("province"),
        F.col("city"),
        F.col("user_id").cast("string"),
        F.col("ad_id").cast("string"),
    )
    return clicks.select(F.col("user_id").cast("string").alias("msg_key"), value.alias("msg_value"))
