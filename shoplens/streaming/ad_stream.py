"""The real-time ad-click job on Structured Streaming.

Source: the ad-click topic (Kafka, or its Parquet files offline) read with an explicit schema. Each micro-batch runs these
steps in ``foreachBatch``:

1. messages are parsed, and those stored before are dropped: redelivered copies are identical, so they are looked up by
   partition and offset among the stored messages of the same publish days, however old those are;
2. malformed ones of the rest go to ``quarantine``, clicks to ``clicks``;
3. per (date, user, ad) counts are added to ``ad_user_click_count``;
4. the listing time of every touched (date, user, ad) group whose count has reached the threshold is worked out anew from
   its stored clicks. New users enter ``ad_blacklist``; a late click can move a listed user's time earlier, never later;
5. for the dates of the batch, and those on which a newly listed or moved user clicked since the listing, ``accepted`` and
   the reports made from it (``ad_stat``, ``ad_province_top3``, ``ad_click_trend``) are replaced;
6. ``ad_trend_recent`` is replaced by the newest minutes of the trend.

So every table is what the batch operators give for all messages so far, in whatever order they came. The tables are
``VersionedTable``s split by date: a batch opens the dates that it touches and no others, however long the history is, and
commits each table under its batch id, so a batch replayed after a failure or restart is applied exactly once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import ads, merge
from shoplens.sources.schemas import AD_CLICK
from shoplens.sources.versioned import VersionedTable

QUARANTINE = "kafka_partition int, kafka_offset bigint, msg_value string, published_at timestamp"
USER_COUNTS = "date string, user_id bigint, ad_id bigint, click_count bigint"
BLACKLIST = "user_id bigint, blacklisted_at timestamp"
STATS = "date string, province string, city string, ad_id bigint, click_count bigint"
TOP3 = "date string, province string, ad_id bigint, click_count bigint"
TREND = "date string, hour string, minute string, ad_id bigint, click_count bigint"
SEEN = "kafka_partition int, kafka_offset bigint, published_on date"


class AdTables:
    """The job's stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        def table(name: str, schema: str, part_col: str | None = "date", layout: str = "partitions") -> VersionedTable:
            return VersionedTable(spark, f"{root}/{name}", schema, part_col=part_col, layout=layout)

        self.seen = table("seen", SEEN, "published_on", "append")
        self.quarantine = table("quarantine", QUARANTINE, None, "append")
        self.clicks = table("clicks", AD_CLICK, layout="append")
        self.user_counts = table("ad_user_click_count", USER_COUNTS)
        self.blacklist = table("ad_blacklist", BLACKLIST, None)
        self.accepted = table("accepted", AD_CLICK)
        self.stats = table("ad_stat", STATS)
        self.top3 = table("ad_province_top3", TOP3)
        self.trend = table("ad_click_trend", TREND)
        self.recent = table("ad_trend_recent", TREND, None)


def ingest(tables: AdTables, batch: DataFrame, batch_id: int) -> None:
    """Store the batch's new clicks and malformed messages."""
    parsed = ads.parse_messages(batch.distinct()).withColumn("published_on", F.to_date("published_at")).persist()
    new, kept = parsed, [parsed]
    try:
        days = [str(r.published_on) for r in parsed.select("published_on").distinct().collect()]
        if set(days) & set(tables.seen.parts(batch_id)):
            # Few messages come again. Once Spark has counted their ids, it drops them without shuffling all the others.
            stored = tables.seen.read(before=batch_id, parts=days)
            again = stored.join(parsed, ads.MESSAGE_ID, "left_semi").select(*ads.MESSAGE_ID).persist()
            kept.append(again)
            again.count()
            new = parsed.join(again, ads.MESSAGE_ID, "left_anti")
        # Clicks are committed last: once they are stored, the batch is complete.
        tables.seen.commit(batch_id, new)
        tables.quarantine.commit(batch_id, ads.quarantine_of(new))
        tables.clicks.commit(batch_id, ads.clicks_of(new))
    finally:
        for rows in kept:
            rows.unpersist()


def update_counts(tables: AdTables, batch_id: int) -> None:
    """Add the batch's clicks per (date, user, ad) to the stored counts."""
    delta = ads.user_click_counts(tables.clicks.read_batch(batch_id))
    before = tables.user_counts.read(before=batch_id, parts=tables.clicks.batch_parts(batch_id))
    tables.user_counts.commit(batch_id, merge.upsert_add(before, delta, ads.USER_AD_KEY, "click_count"))


def update_blacklist(tables: AdTables, batch_id: int, threshold: int) -> None:
    """List users whose groups reach the threshold, and move listing times earlier where late clicks ask for it."""
    dates, enough = tables.clicks.batch_parts(batch_id), F.col("click_count") >= threshold
    counts = tables.user_counts.read(before=batch_id + 1, parts=dates).where(enough)
    earlier = tables.user_counts.read(before=batch_id, parts=dates).where(enough)
    # Each click raises its group's count, so the groups of the batch are those whose count is new. They are worked out
    # first: Spark then knows how few they are and need not shuffle the clicks to join them.
    reached = counts.join(earlier, [*ads.USER_AD_KEY, "click_count"], "left_anti").persist()
    try:
        dates = [r.date for r in reached.select("date").distinct().collect()]
        clicks = tables.clicks.read(before=batch_id + 1, parts=dates).join(reached, ads.USER_AD_KEY, "left_semi")
        listed = tables.blacklist.read(before=batch_id).unionByName(ads.blacklist(clicks, threshold))
        tables.blacklist.commit(batch_id, listed.groupBy("user_id").agg(F.min("blacklisted_at").alias("blacklisted_at")))
    finally:
        reached.unpersist()


def affected_dates(tables: AdTables, batch_id: int) -> list[str]:
    """The dates whose accepted clicks a batch changes: its own, and those on which users clicked whom it listed."""
    own = set(tables.clicks.batch_parts(batch_id))
    listed = tables.blacklist.read(before=batch_id + 1)
    changed = listed.join(tables.blacklist.read(before=batch_id), ["user_id", "blacklisted_at"], "left_anti")
    changed = changed.select("user_id", F.date_format("blacklisted_at", "yyyy-MM-dd").alias("since"))
    first = changed.agg(F.min("since").alias("since")).first().since
    later = [d for d in tables.user_counts.parts(batch_id + 1) if first is not None and d >= first and d not in own]
    if later:
        counts = tables.user_counts.read(before=batch_id + 1, parts=later).join(changed, "user_id").where("date >= since")
        own.update(r.date for r in counts.select("date").distinct().collect())
    return sorted(own)


def update_accepted(tables: AdTables, batch_id: int) -> list[str]:
    """Replace the accepted clicks of all dates that the batch affects; returns these dates."""
    dates = affected_dates(tables, batch_id)
    clicks, listed = tables.clicks.read(before=batch_id + 1, parts=dates), tables.blacklist.read(before=batch_id + 1)
    tables.accepted.commit(batch_id, ads.accepted_clicks(clicks, listed), dates)
    return dates


def update_reports(tables: AdTables, batch_id: int, dates: list[str], reports: set[str]) -> None:
    """Replace the given reports for the given dates."""
    accepted = tables.accepted.read(before=batch_id + 1, parts=dates)
    if "stats" in reports:
        tables.stats.commit(batch_id, ads.ad_stats(accepted), dates)
    if "top3" in reports:
        tables.top3.commit(batch_id, ads.province_top(ads.ad_stats(accepted)), dates)
    if "trend" in reports:
        tables.trend.commit(batch_id, ads.click_trend(accepted), dates)


def update_recent(tables: AdTables, batch_id: int, horizon: int) -> None:
    """Replace the recent trend by the last ``horizon`` minutes up to the newest accepted click."""
    dates = tables.trend.parts(batch_id + 1)
    if dates:
        # The newest date has the newest minute; the span reaches back from there, at most from its midnight.
        start = datetime.strptime(dates[-1], "%Y-%m-%d") - timedelta(minutes=horizon - 1)
        dates = [d for d in dates if d >= f"{start:%Y-%m-%d}"]
    trend = tables.trend.read(before=batch_id + 1, parts=dates)
    tables.recent.commit(batch_id, ads.recent_trend(trend, horizon))


#: What each table is made from, besides the clicks.
NEEDS = {
    "clicks": (),
    "user_counts": ("user_counts",),
    "blacklist": ("user_counts", "blacklist"),
    "accepted": ("user_counts", "blacklist", "accepted"),
    "stats": ("user_counts", "blacklist", "accepted", "stats"),
    "top3": ("user_counts", "blacklist", "accepted", "top3"),
    "trend": ("user_counts", "blacklist", "accepted", "trend"),
    "recent": ("user_counts", "blacklist", "accepted", "trend", "recent"),
}


def process_batch(
    tables: AdTables, batch: DataFrame, batch_id: int, threshold: int, wanted: tuple[str, ...] = tuple(NEEDS), horizon: int = 60
) -> None:
    """Apply one micro-batch to the wanted tables and those they are made from, each at most once per batch id."""
    steps = {step for name in wanted for step in NEEDS[name]}
    if batch_id not in tables.clicks.committed():
        ingest(tables, batch, batch_id)
    if "user_counts" in steps and batch_id not in tables.user_counts.committed():
        update_counts(tables, batch_id)
    if "blacklist" in steps and batch_id not in tables.blacklist.committed():
        update_blacklist(tables, batch_id, threshold)
    if "accepted" in steps:
        update_reports(tables, batch_id, update_accepted(tables, batch_id), steps)
    if "recent" in steps and batch_id not in tables.recent.committed():
        update_recent(tables, batch_id, horizon)


def start_ad_stream(
    spark: SparkSession,
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    threshold: int = 100,
    processing_time: str | None = None,
    wanted: tuple[str, ...] = tuple(NEEDS),
    horizon: int = 60,
) -> StreamingQuery:
    """Start the job on a streaming DataFrame of topic messages.

    With ``processing_time`` (e.g. ``"2 seconds"``) it runs continuously in micro-batches;
    without, it processes what is available and stops. Restarting with the same
    ``checkpoint_dir`` resumes after the last committed batch. ``wanted`` names the tables to keep
    (keys of ``NEEDS``), by default all, and ``horizon`` the minutes that the recent trend spans.
    """
    tables = AdTables(spark, out_dir.rstrip("/"))
    writer = (
        messages.writeStream.foreachBatch(lambda df, batch_id: process_batch(tables, df, batch_id, threshold, wanted, horizon))
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
