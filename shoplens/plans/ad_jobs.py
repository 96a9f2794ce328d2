"""Ad-click jobs over the raw ad-click topic (``ad_click_message``).

The reports that the shop keeps current (counts, blacklist, accepted clicks, totals, top three and
trend) run the stream of ``shoplens.streaming.ad_stream`` and return its stored tables. The others
read the topic at once, from the same ingest: parse, drop malformed, count each message once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.times import add_time_keys as _add_time_keys
from shoplens.operators import ads, merge
from shoplens.runtime import table, use_utc, work_dir
from shoplens.sources.messages import publish_files, read_message_files
from shoplens.sources.versioned import VersionedTable
from shoplens.streaming.ad_stream import NEEDS, AdTables, start_ad_stream

DEFAULT_THRESHOLD = 100
DEFAULT_CUTOFF = "2026-03-20 00:00:00"
LOOKUP_CUTOFF = "2026-03-31 00:00:00"


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ads.ingest_clicks(table(spark, base_dir, "ad_click_message"))


def _accepted(spark: SparkSession, base_dir: str, threshold: int) -> DataFrame:
    clicks = _clicks(spark, base_dir)
    return ads.accepted_clicks(clicks, ads.blacklist(clicks, threshold))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _streamed(
    spark: SparkSession, base_dir: str, wanted: tuple[str, ...], threshold: int, out_dir: str | None, horizon: int = 60
) -> AdTables:
    """Run the ad stream over the topic, keeping the wanted tables. With the same ``out_dir`` it resumes."""
    use_utc(spark)
    root = (out_dir or work_dir(spark, "ad_stream")).rstrip("/")
    messages = read_message_files(spark, f"{base_dir.rstrip('/')}/ad_click_message.parquet")
    _run(start_ad_stream(spark, messages, root, f"{root}/_checkpoint", threshold=threshold, wanted=wanted, horizon=horizon))
    return AdTables(spark, root)


def ad_message_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the ad-click topic as a stream (explicit schema, redeliveries dropped, malformed
    messages quarantined) and return the stored clicks. Re-running with the same ``out_dir``
    resumes from its checkpoint and adds nothing twice."""
    return _streamed(spark, base_dir, ("clicks",), DEFAULT_THRESHOLD, out_dir).clicks.read()


def ad_user_click_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks per (date, user, ad), added up batch by batch in a stored table."""
    return _streamed(spark, base_dir, ("user_counts",), DEFAULT_THRESHOLD, out_dir).user_counts.read()


def ad_blacklist(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Users reaching ``threshold`` clicks on one ad in one day, with the time they were listed."""
    return _streamed(spark, base_dir, ("blacklist",), threshold, out_dir).blacklist.read()


def ad_accepted_clicks(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Clicks not made by a listed user after the listing time."""
    return _streamed(spark, base_dir, ("accepted",), threshold, out_dir).accepted.read()


def ad_stat(spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Accepted clicks per (date, province, city, ad)."""
    return _streamed(spark, base_dir, ("stats",), threshold, out_dir).stats.read()


def ad_province_top3(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """The three most-clicked ads per day and province."""
    return _streamed(spark, base_dir, ("top3",), threshold, out_dir).top3.read()


def ad_click_trend(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Accepted clicks per ad and event minute."""
    return _streamed(spark, base_dir, ("trend",), threshold, out_dir).trend.read()


def ad_trend_recent(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, horizon: int = 60, out_dir: str | None = None
) -> DataFrame:
    """Accepted clicks per ad and minute over the most recent ``horizon`` minutes of event time."""
    return _streamed(spark, base_dir, ("recent",), threshold, out_dir, horizon).recent.read()


def ad_purchase_attribution(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, window_hours: int = 24
) -> DataFrame:
    """Each purchase with the accepted ad click that its buyer made last beforehand, at most ``window_hours`` earlier."""
    purchases = ads.purchases(table(spark, base_dir, "user_visit_action"))
    return ads.attribute_purchases(purchases, _accepted(spark, base_dir, threshold), window_hours)


def ad_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per (date, ad), within about 1% relative error."""
    return ads.reach(_clicks(spark, base_dir))


def add_time_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click with its day, day-hour and minute keys and formatted time."""
    keyed = _add_time_keys(_clicks(spark, base_dir), "event_time")
    return keyed.select("kafka_partition", "kafka_offset", "date_key", "date_hour", "minute_key", "time_text")


def lookup_click_counts(spark: SparkSession, base_dir: str, cutoff: str = LOOKUP_CUTOFF) -> DataFrame:
    """Stored (date, user, ad) counts, from clicks published before ``cutoff``, looked up for the keys
    of clicks published from ``cutoff`` on; 0 when a key is not stored."""
    clicks = _clicks(spark, base_dir)
    before = F.col("published_at") < F.to_timestamp(F.lit(cutoff))
    stored = ads.user_click_counts(clicks.where(before))
    keys = clicks.where(~before).select(*ads.USER_AD_KEY).distinct()
    return keys.join(stored, ads.USER_AD_KEY, "left").select(
        *ads.USER_AD_KEY, F.coalesce(F.col("click_count"), F.lit(0)).cast("bigint").alias("click_count")
    )


def _split(clicks: DataFrame, cutoff: str):
    before = F.col("published_at") < F.to_timestamp(F.lit(cutoff))
    return clicks.where(before), clicks.where(~before)


def upsert_replace(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """Per-key totals stored from clicks before ``cutoff``, then merged with recomputed totals of the
    keys touched from ``cutoff`` on, replacing them. Each version is published atomically."""
    clicks = _clicks(spark, base_dir)
    early, late = _split(clicks, cutoff)
    target = ads.ad_stats(early)
    delta = ads.ad_stats(clicks).join(late.select(*ads.STAT_KEY).distinct(), ads.STAT_KEY, "left_semi")
    schema = "date string, province string, city string, ad_id bigint, click_count bigint"
    store = VersionedTable(spark, out_dir or work_dir(spark, "ad_stat"), schema, part_col="date")
    store.commit(0, target)
    touched_dates = delta.select("date").distinct()
    current = store.read().join(touched_dates, "date", "left_semi")
    store.commit(1, merge.upsert_replace(current, delta, ads.STAT_KEY))
    return store.read()


def upsert_add(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF, out_dir: str | None = None) -> DataFrame:
    """(date, user, ad) counts stored from clicks before ``cutoff``, plus the counts of later clicks
    added as batch 1; applying batch 1 a second time is a no-op."""
    clicks = _clicks(spark, base_dir)
    early, late = _split(clicks, cutoff)
    schema = "date string, user_id bigint, ad_id bigint, click_count bigint"
    store = VersionedTable(spark, out_dir or work_dir(spark, "ad_user_click_count"), schema, part_col="date")
    store.commit(0, ads.user_click_counts(early))
    delta = ads.user_click_counts(late)
    for _ in range(2):
        if 1 not in store.committed():
            current = store.read().join(delta.select("date").distinct(), "date", "left_semi")
            store.commit(1, merge.upsert_add(current, delta, ads.USER_AD_KEY, "click_count"))
    return store.read()


def replace_groups(spark: SparkSession, base_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Province top three stored from clicks before ``cutoff``; groups touched later are replaced by
    the top three over all clicks."""
    clicks = _clicks(spark, base_dir)
    early, late = _split(clicks, cutoff)
    target = ads.province_top(ads.ad_stats(early))
    touched = late.select(*ads.PROVINCE_KEY).distinct()
    delta = ads.province_top(ads.ad_stats(clicks)).join(touched, ads.PROVINCE_KEY, "left_semi")
    return merge.replace_groups(target, delta, ads.PROVINCE_KEY)


def intersect_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users present both in the browsing log and among ad clickers."""
    browsing = table(spark, base_dir, "user_visit_action").where(F.col("user_id").isNotNull()).select("user_id")
    clicking = _clicks(spark, base_dir).select("user_id")
    return browsing.intersect(clicking)


def delete_rows(spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The user table without blacklisted users."""
    listed = ads.blacklist(_clicks(spark, base_dir), threshold)
    users = table(spark, base_dir, "user_info")
    return merge.delete_rows(users, listed, ["user_id"])


def ad_realtime_report(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Run the whole real-time ad job over the topic and summarise its stored tables:
    rows and clicks per table."""
    tables = _streamed(spark, base_dir, tuple(NEEDS), threshold, out_dir)
    parts = []
    for name, stored, measure in [
        ("clicks", tables.clicks, None),
        ("quarantine", tables.quarantine, None),
        ("ad_user_click_count", tables.user_counts, "click_count"),
        ("ad_blacklist", tables.blacklist, None),
        ("accepted", tables.accepted, None),
        ("ad_stat", tables.stats, "click_count"),
        ("ad_province_top3", tables.top3, "click_count"),
        ("ad_click_trend", tables.trend, "click_count"),
        ("ad_trend_recent", tables.recent, "click_count"),
    ]:
        clicks = F.sum(measure) if measure else F.count(F.lit(1))
        parts.append(
            stored.read().agg(F.count(F.lit(1)).alias("row_count"), clicks.cast("bigint").alias("clicks")).select(
                F.lit(name).alias("table_name"), "row_count", "clicks"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def message_publish(
    spark: SparkSession, base_dir: str, threshold: int = DEFAULT_THRESHOLD, out_dir: str | None = None
) -> DataFrame:
    """Publish accepted clicks as keyed text messages to a folder and read them back."""
    folder = out_dir or work_dir(spark, "ad_outgoing")
    publish_files(ads.to_messages(_accepted(spark, base_dir, threshold)), folder)
    return spark.read.parquet(folder)
