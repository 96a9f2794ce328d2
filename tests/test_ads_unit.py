"""Ad-click parsing, blacklist, merges, versioned tables and the streaming job on built messages."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from shoplens.operators import ads, merge
from shoplens.sources.messages import read_message_files
from shoplens.sources.schemas import AD_CLICK_MESSAGE
from shoplens.sources.versioned import VersionedTable
from shoplens.streaming.ad_stream import AdTables, process_batch, start_ad_stream, update_blacklist

T0 = datetime(2026, 3, 1, 10, 0, 0)


def millis(t: datetime) -> int:
    return int((t - datetime(1970, 1, 1)).total_seconds() * 1000)


def messages(spark, rows):
    """rows: (partition, offset, value, published seconds after T0)."""
    full = [("ad_click_events", p, o, None, v, T0 + timedelta(seconds=s)) for p, o, v, s in rows]
    return spark.createDataFrame(full, AD_CLICK_MESSAGE)


def click(user, ad, t, province="P", city="C"):
    return f"{millis(t)} {province} {city} {user} {ad}"


def test_parse_and_quarantine(spark):
    # Made-up topic messages for the test, some deliberately malformed.
    rows = [
        (0, 1, click(7, 3, T0), 1),
        (0, 1, click(7, 3, T0), 1),  # redelivered copy
        (0, 2, "  " + click(8, 3, T0).replace(" ", "   ") + " ", 2),  # extra spaces are fine
        (0, 3, "123 P C", 3),  # too few fields
        (0, 4, f"{millis(T0)} P C x 3", 4),  # non-numeric user
        (0, 5, "", 5),
        (1, 1, click(9, 4, T0 - timedelta(days=2)), 6),  # late: counted on its own date
    ]
    parsed = ads.parse_messages(messages(spark, rows))
    clicks = ads.ingest_clicks(messages(spark, rows)).orderBy("kafka_partition", "kafka_offset").collect()
    assert [(c.kafka_partition, c.kafka_offset, c.user_id, c.date) for c in clicks] == [
        (0, 1, 7, "2026-03-01"), (0, 2, 8, "2026-03-01"), (1, 1, 9, "2026-02-27")
    ]
    assert clicks[0].event_time == T0
    assert sorted(r.kafka_offset for r in ads.quarantine_of(parsed).collect()) == [3, 4, 5]


def test_blacklist_and_accepted(spark):
    rows = [(0, i, click(7, 3, T0 + timedelta(seconds=i)), i) for i in range(5)]
    rows += [(0, 10, click(7, 4, T0 + timedelta(seconds=2)), 10)]
    rows += [(0, 11, click(8, 3, T0), 11)]
    clicks = ads.ingest_clicks(messages(spark, rows))
    listed = ads.blacklist(clicks, 3).collect()
    assert [(r.user_id, r.blacklisted_at) for r in listed] == [(7, T0 + timedelta(seconds=2))]
    accepted = ads.accepted_clicks(clicks, ads.blacklist(clicks, 3))
    kept = sorted((r.user_id, r.kafka_offset) for r in accepted.collect())
    # the threshold click and one at the same time are kept; later clicks of user 7 are dropped
    assert kept == [(7, 0), (7, 1), (7, 2), (7, 10), (8, 11)]


def test_merges(spark):
    target = spark.createDataFrame([("d1", 1, 5), ("d1", 2, 1), ("d2", 1, 2)], "date string, k long, n long")
    delta = spark.createDataFrame([("d1", 2, 7), ("d3", 1, 1)], "date string, k long, n long")
    replaced = sorted(tuple(r) for r in merge.upsert_replace(target, delta, ["date", "k"]).collect())
    assert replaced == [("d1", 1, 5), ("d1", 2, 7), ("d2", 1, 2), ("d3", 1, 1)]
    twice = merge.upsert_replace(merge.upsert_replace(target, delta, ["date", "k"]), delta, ["date", "k"])
    assert sorted(tuple(r) for r in twice.collect()) == replaced
    added = sorted(tuple(r) for r in merge.upsert_add(target, delta, ["date", "k"], "n").collect())
    assert added == [("d1", 1, 5), ("d1", 2, 8), ("d2", 1, 2), ("d3", 1, 1)]
    groups = sorted(tuple(r) for r in merge.replace_groups(target, delta, ["date"]).collect())
    assert groups == [("d1", 2, 7), ("d2", 1, 2), ("d3", 1, 1)]
    dup = spark.createDataFrame([("d9", 1, 1), ("d9", 1, 2), ("d1", 1, 99)], "date string, k long, n long")
    absent = merge.insert_absent(target, dup, ["date", "k"]).collect()
    assert len(absent) == 4 and ("d1", 1, 5) in [tuple(r) for r in absent]
    gone = merge.delete_rows(target, spark.createDataFrame([(1,)], "k long"), ["k"])
    assert sorted(tuple(r) for r in gone.collect()) == [("d1", 2, 1)]


def test_add_to_set(spark):
    users = spark.createDataFrame([(1, "A", None), (2, "A", None), (3, "B", ["x"])], "user_id long, city string, tags array<string>")
    updates = spark.createDataFrame([(0, "A", "t1"), (1, "A", "t1"), (2, "B", "x"), (3, "A", "t2"), (4, "Z", "q")], "seq int, city string, value string")
    out = {r.user_id: r.tags for r in merge.add_to_set(users, updates, "city", "tags", "user_id").collect()}
    assert out == {1: ["t1", "t2"], 2: None, 3: ["x"]}


def test_versioned_table_applies_a_batch_once(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"), "date string, n long", part_col="date")
    assert store.commit(0, spark.createDataFrame([("d1", 1), ("d2", 2)], "date string, n long"))
    assert store.commit(1, spark.createDataFrame([("d2", 5)], "date string, n long"))
    assert not store.commit(1, spark.createDataFrame([("d2", 50)], "date string, n long"))
    assert sorted(tuple(r) for r in store.read().collect()) == [("d1", 1), ("d2", 5)]
    assert sorted(tuple(r) for r in store.read(before=1).collect()) == [("d1", 1), ("d2", 2)]


def test_stream_equals_batch_across_restarts(spark, tmp_path):
    rows = []
    for i in range(40):
        user = 7 if i % 2 == 0 else 100 + i
        t = T0 + timedelta(minutes=i)
        rows.append((i % 2, i, click(user, 3 if i % 3 else 4, t, province=f"P{i % 3}"), i * 60))
    # Made-up messages: a redelivery and a deliberately broken value.
    rows.append((0, 0, rows[0][2], 0))
    rows.append((1, 99, "broken", 2400))
    source = tmp_path / "topic"
    os.makedirs(source)
    full = messages(spark, rows)
    # Three time-ordered files; the job is stopped after the first and restarted from its checkpoint.
    for part, (lo, hi) in enumerate([(0, 900), (900, 1800), (1800, 99999)]):
        chunk = full.where((F.unix_timestamp("published_at") - F.lit(int((T0 - datetime(1970, 1, 1)).total_seconds()))).between(lo, hi - 1))
        chunk.coalesce(1).write.parquet(str(source / f"part{part}"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run(glob_dirs):
        stream = spark.readStream.schema(AD_CLICK_MESSAGE).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(str(source))
        q = start_ad_stream(spark, stream, out, ckpt, threshold=5)
        q.awaitTermination()
        assert q.exception() is None

    run(None)
    run(None)  # restart: nothing new, nothing applied twice
    tables = AdTables(spark, out)
    clicks = ads.ingest_clicks(full)
    listed = ads.blacklist(clicks, 5)
    accepted = ads.accepted_clicks(clicks, listed)

    def same(stored, batch):
        assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in batch.collect())

    same(tables.clicks.read(), clicks)
    same(tables.user_counts.read(), ads.user_click_counts(clicks))
    same(tables.blacklist.read(), listed)
    same(tables.accepted.read(), accepted)
    same(tables.stats.read(), ads.ad_stats(accepted))
    same(tables.top3.read(), ads.province_top(ads.ad_stats(accepted)))
    same(tables.trend.read(), ads.click_trend(accepted))
    assert tables.quarantine.read().count() == 1


def test_late_and_repeated_messages_across_batches(spark, tmp_path):
    # Made-up messages: user 7 reaches the threshold, a lagging partition then brings earlier clicks.
    rows = [(0, i, click(7, 3, T0 + timedelta(seconds=10 * i)), 10 * i) for i in range(6)]
    rows += [(0, 50 + i, click(8, 3, T0 + timedelta(days=i)), 86400 * i) for i in range(3)]
    rows += [(0, 60, click(7, 9, T0 + timedelta(days=1), city="Z"), 86400)]
    late = [(1, i, click(7, 3, T0 + timedelta(seconds=3 * i)), 3 * i) for i in range(1, 4)]
    overflow = [(1, 90, "999999999999999999 P C 7 3", 5)]
    batches = [rows, late + rows[:2] + overflow, [rows[3], late[0], overflow[0]]]
    source = str(tmp_path / "topic")
    for batch in batches:
        messages(spark, batch).repartition(2).write.mode("append").parquet(source)
        stream = read_message_files(spark, source)
        query = start_ad_stream(spark, stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), threshold=4)
        query.awaitTermination()
        assert query.exception() is None
    tables = AdTables(spark, str(tmp_path / "out"))
    clicks = ads.ingest_clicks(messages(spark, rows + late))
    listed = ads.blacklist(clicks, 4)
    assert [r.blacklisted_at for r in listed.collect()] == [T0 + timedelta(seconds=9)]
    accepted = ads.accepted_clicks(clicks, listed)
    for stored, expected in [
        (tables.clicks, clicks),
        (tables.user_counts, ads.user_click_counts(clicks)),
        (tables.blacklist, listed),
        (tables.accepted, accepted),
        (tables.stats, ads.ad_stats(accepted)),
        (tables.top3, ads.province_top(ads.ad_stats(accepted))),
        (tables.trend, ads.click_trend(accepted)),
    ]:
        assert sorted(tuple(r) for r in stored.read().collect()) == sorted(tuple(r) for r in expected.collect())
    assert [r.kafka_offset for r in tables.quarantine.read().collect()] == [90]


def test_emptied_partition_and_split_partition(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "t"), "date string, n long", part_col="date")
    store.commit(0, spark.createDataFrame([("d1", 1), ("d2", 2)], "date string, n long"))
    store.commit(1, spark.createDataFrame([("d1", 3)], "date string, n long"), ["d1", "d2"])
    assert [tuple(r) for r in store.read().collect()] == [("d1", 3)]


def test_recent_trend_spans_midnight_and_takes_late_clicks(spark, tmp_path):
    midnight = datetime(2026, 3, 2)
    minutes = [-31, -30, -29, -29, -1, 0, 0]
    rows = [(0, i, click(i, 3, midnight + timedelta(minutes=m, seconds=5)), i) for i, m in enumerate(minutes)]
    source = str(tmp_path / "topic")
    for batch in ([*rows[:2], rows[-1]], rows[2:6]):  # the newest minute comes first, the rest is late
        messages(spark, batch).write.mode("append").parquet(source)
        query = start_ad_stream(
            spark, read_message_files(spark, source), str(tmp_path / "out"), str(tmp_path / "ckpt"), wanted=("recent",), horizon=30
        )
        query.awaitTermination()
        assert query.exception() is None
    stored = {tuple(r) for r in AdTables(spark, str(tmp_path / "out")).recent.read().collect()}
    assert stored == {("2026-03-01", "23", "31", 3, 2), ("2026-03-01", "23", "59", 3, 1), ("2026-03-02", "00", "00", 3, 2)}
    assert ads.recent_trend(ads.click_trend(ads.ingest_clicks(messages(spark, [])))).count() == 0


def test_a_batch_opens_only_the_dates_that_it_touches(spark, tmp_path, monkeypatch):
    source, opened = str(tmp_path / "topic"), set()
    read = VersionedTable._read

    def noted(table, versions):
        opened.update(part for _, part in versions)
        return read(table, versions)

    for day in range(4):
        batch = [(0, 10 * day + i, click(7, 3, T0 + timedelta(days=day, seconds=i)), 86_400 * day) for i in range(3)]
        messages(spark, batch).write.mode("append").parquet(source)
        if day == 3:
            monkeypatch.setattr(VersionedTable, "_read", noted)
        start_ad_stream(spark, read_message_files(spark, source), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    # The recent trend may reach back into the day before; tables that aren't split by date are small.
    assert opened == {"2026-03-03", "2026-03-04", "__all__"}


def test_listing_opens_only_dates_on_which_the_batch_takes_a_group_to_the_threshold(spark, tmp_path, monkeypatch):
    tables, opened = AdTables(spark, str(tmp_path / "out")), []
    read = VersionedTable._read

    def noted(table, versions):
        if table is tables.clicks:
            opened.extend(part for _, part in versions)
        return read(table, versions)

    # Made-up messages: user 7 is listed by the first batch. The second has one click of user 8 on that day, and takes
    # user 9 to the threshold on the next. The third does neither.
    next_day = T0 + timedelta(days=1)
    batches = [
        [(0, i, click(7, 3, T0 + timedelta(seconds=i)), i) for i in range(3)],
        [(0, 10, click(8, 3, T0), 10)] + [(0, 11 + i, click(9, 3, next_day + timedelta(seconds=i)), 11) for i in range(3)],
        [(0, 20, click(8, 3, next_day), 20)],
    ]
    for batch_id, (batch, dates) in enumerate(zip(batches, [{"2026-03-01"}, {"2026-03-02"}, set()], strict=True)):
        process_batch(tables, messages(spark, batch), batch_id, 3, ("user_counts",))
        opened.clear()
        with monkeypatch.context() as patched:
            patched.setattr(VersionedTable, "_read", noted)
            update_blacklist(tables, batch_id, 3)
        assert set(opened) == dates
    listed = {r.user_id: r.blacklisted_at for r in tables.blacklist.read().collect()}
    assert listed == {7: T0 + timedelta(seconds=2), 9: next_day + timedelta(seconds=2)}


def plans_of_clicks(tables, monkeypatch):
    """A list that gets the plan of each batch of clicks stored from now on."""
    plans, commit = [], VersionedTable.commit

    def noted(table, batch_id, rows, *replaced):
        if table is tables.clicks:
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return commit(table, batch_id, rows, *replaced)

    monkeypatch.setattr(VersionedTable, "commit", noted)
    return plans


def test_messages_are_not_shuffled_to_drop_redelivered_ones(spark, tmp_path, monkeypatch):
    tables = AdTables(spark, str(tmp_path / "out"))
    plans = plans_of_clicks(tables, monkeypatch)
    # Made-up messages: the second batch brings one of the first again, and one new message twice.
    first = [(0, i, click(7, 3, T0), i) for i in range(3)]
    second = [first[1], (0, 5, click(8, 3, T0), 5), (0, 5, click(8, 3, T0), 5)]
    for batch_id, batch in enumerate([first, second]):
        process_batch(tables, messages(spark, batch), batch_id, 3, ("clicks",))
    assert sorted(r.kafka_offset for r in tables.clicks.read().collect()) == [0, 1, 2, 5]
    assert len(plans) == 2 and "SortMergeJoin" not in plans[0] + plans[1]


def test_a_batch_is_cached_once(spark, tmp_path, monkeypatch):
    tables = AdTables(spark, str(tmp_path / "out"))
    plans = plans_of_clicks(tables, monkeypatch)
    # Made-up messages, one of them twice and one malformed.
    batch = [(0, 1, click(7, 3, T0), 1), (0, 1, click(7, 3, T0), 1), (0, 2, "broken", 2)]
    process_batch(tables, messages(spark, batch), 0, 3, ("user_counts",))
    assert [tuple(r) for r in tables.user_counts.read().collect()] == [("2026-03-01", 7, 3, 1)]
    assert [r.kafka_offset for r in tables.quarantine.read().collect()] == [2]
    assert [plan.count("InMemoryRelation") for plan in plans] == [1]
