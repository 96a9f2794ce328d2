"""Change-log analytics on small hand-built logs."""

from __future__ import annotations

from datetime import datetime, timedelta

from shoplens.operators import keyed

SCHEMA = "seq long, ts timestamp, key string, member string, op string, value double, expires_at timestamp"
T0 = datetime(2026, 3, 1, 0, 0, 0)


def log(spark, rows):
    """rows: (key, op, member, value, seconds after T0, expires seconds after T0 or None)."""
    full = [
        (i + 1, T0 + timedelta(seconds=t), k, m, op, v, None if e is None else T0 + timedelta(seconds=e))
        for i, (k, op, m, v, t, e) in enumerate(rows)
    ]
    return spark.createDataFrame(full, SCHEMA)


def test_running_counters(spark):
    rows = [("views:a", "incr", None, d, i, None) for i, d in enumerate([1.0, 1.0, 5.0])]
    rows += [("views:b", "incr", None, d, 10 + i, None) for i, d in enumerate([2.0, -1.0, -5.0])]
    out = keyed.running_counters(log(spark, rows)).orderBy("seq").collect()
    assert [r.balance for r in out] == [1.0, 2.0, 7.0, 2.0, 1.0, -4.0]


def test_latest_state(spark):
    rows = [
        ("cache:a", "set", None, 1.0, 1, None),
        ("cache:a", "set", None, 2.0, 2, None),
        ("cache:b", "set", None, 3.0, 3, None),
        ("cache:b", "del", None, None, 4, None),
        ("cache:c", "del", None, None, 5, None),
        ("cache:c", "set", None, 4.0, 6, None),
        ("cache:d", "set", None, None, 7, None),
        ("cache:d", "set", None, 5.0, 8, None),
    ]
    out = {r.key: (r.value, r.previous_value, r.last_seq) for r in keyed.latest_state(log(spark, rows)).collect()}
    assert out == {"cache:a": (2.0, 1.0, 2), "cache:c": (4.0, None, 6), "cache:d": (5.0, None, 8)}


def test_live_records_expiry(spark):
    as_of = (T0 + timedelta(seconds=100)).strftime("%Y-%m-%d %H:%M:%S")
    rows = [
        ("cache:keep", "set", None, 1.0, 1, 160),  # 60 s left
        ("cache:gone", "set", None, 2.0, 1, 50),  # expired before as_of
        ("cache:persist", "set", None, 3.0, 1, 20),
        ("cache:persist", "persist", None, None, 10, None),  # persisted before expiry
        ("cache:late", "set", None, 4.0, 1, 20),
        ("cache:late", "persist", None, None, 30, None),  # too late: already expired
        ("cache:extend", "set", None, 5.0, 1, None),
        ("cache:extend", "expire", None, None, 5, 300),
        ("cache:del", "set", None, 6.0, 1, None),
        ("cache:del", "del", None, None, 2, None),
        ("cache:future", "set", None, 7.0, 200, None),  # after as_of: ignored
        ("cache:revive", "set", None, 8.0, 1, 5),
        ("cache:revive", "set", None, 9.0, 40, None),
    ]
    out = {r.key: (r.value, r.ttl_seconds) for r in keyed.live_records(log(spark, rows), as_of).collect()}
    assert out == {
        "cache:keep": (1.0, 60),
        "cache:persist": (3.0, -1),
        "cache:extend": (5.0, 200),
        "cache:revive": (9.0, -1),
    }


def test_recent_items(spark):
    names = ["HashMap", "ArrayList", "LinkedList", "TreeMap", "Vector", "LinkedHashMap", "HashSet", "TreeSet", "TreeMap"]
    rows = [("recent:k", "push", n, None, i, None) for i, n in enumerate(names)]
    changes = log(spark, rows)
    top = keyed.recent_items(changes, 0, 3).orderBy("position").collect()
    assert [r.member for r in top] == ["TreeMap", "TreeSet", "HashSet", "LinkedHashMap"]
    assert {r.list_length for r in top} == {9}
    tail = keyed.recent_items(changes, -2, -1).orderBy("position").collect()
    assert [(r.position, r.member) for r in tail] == [(7, "ArrayList"), (8, "HashMap")]
    assert keyed.recent_items(changes, 5, 2).count() == 0


def test_sets_and_comparison(spark):
    rows = [("tags:a", "add", f"e{i}", None, i, None) for i in range(9)]
    rows += [("tags:b", "add", m, None, 20 + i, None) for i, m in enumerate(["e0", "e3", "e4", "e8", "e9"])]
    rows += [("tags:a", "rem", "e1", None, 40, None), ("tags:a", "rem", "e2", None, 41, None)]
    rows += [("tags:a", "rem", "e6", None, 42, None), ("tags:a", "add", "e6", None, 43, None)]
    members = keyed.group_members(log(spark, rows))
    sizes = {r.key: r.set_size for r in members.collect()}
    assert sizes == {"tags:a": 7, "tags:b": 5}
    pairs = keyed.pairs_frame(spark, [("tags:a", "tags:b")])
    cmp = keyed.compare_groups(members, pairs).collect()
    inter = sorted(r.member for r in cmp if r.in_left and r.in_right)
    diff = sorted(r.member for r in cmp if r.in_left and not r.in_right)
    assert inter == ["e0", "e3", "e4", "e8"]
    assert diff == ["e5", "e6", "e7"]
    assert len(cmp) == 8


def test_merge_profiles(spark):
    rows = [("profile:p", "hset", f"key{i}", float(i), i, None) for i in range(1, 6)]
    rows += [("profile:p", "hset", "key6", 6.0, 6, None), ("profile:p", "hset", "key6", 9.0, 7, None)]
    rows += [("profile:p", "hdel", "key2", None, 8, None)]
    out = {r.field: (r.value, r.field_count) for r in keyed.merge_profiles(log(spark, rows)).collect()}
    assert out == {"key1": (1.0, 5), "key3": (3.0, 5), "key4": (4.0, 5), "key5": (5.0, 5), "key6": (9.0, 5)}


def test_leaderboard(spark):
    rows = [("rank:r", "zadd", f"key{i}", s, i, None) for i, s in enumerate([3.0, 6.0, 4.0, 5.0, 0.2], start=1)]
    rows += [
        ("rank:r", "zadd", "gone", 9.0, 6, None),
        ("rank:r", "zrem", "gone", None, 7, None),
        ("rank:r", "zincr", "key2", 0.2, 8, None),
        ("rank:r", "zincr", "fresh", 1.5, 9, None),
        ("rank:r", "zincr", "fresh", None, 10, None),  # no value: ignored
        ("rank:r", "zadd", "key1", 1.0, 11, None),  # a later zadd replaces the score
        ("rank:r", "zincr", "key1", 2.0, 12, None),
    ]
    scores = keyed.sorted_set_scores(log(spark, rows))
    board = {r.member: (r.score, r.rank, r.member_count) for r in keyed.leaderboard(scores).collect()}
    assert board == {
        "key5": (0.2, 0, 6), "fresh": (1.5, 1, 6), "key1": (3.0, 2, 6),
        "key3": (4.0, 3, 6), "key4": (5.0, 4, 6), "key2": (6.2, 5, 6),
    }
    top = keyed.leaderboard_top(scores, 2).orderBy("position").collect()
    assert [(r.position, r.member) for r in top] == [(0, "key2"), (1, "key4")]
    rng = keyed.score_range_counts(scores, 1.0, 4.0).first()
    assert (rng.member_count, rng.in_range_count) == (6, 3)


def test_recent_items_every_slice_matches_python(spark):
    names = [f"m{i % 4}" for i in range(11)]
    rows = [("recent:k", "push", n, None, i, None) for i, n in enumerate(names)]
    rows += [("recent:j", "push", "only", None, 50, None)]
    changes = log(spark, rows)
    newest = list(reversed(names))
    for start, stop in [(0, 3), (2, 20), (-3, -1), (-20, -9), (0, -1), (-4, 7), (3, 1)]:
        n = len(newest)
        lo = max(start if start >= 0 else n + start, 0)
        hi = min(stop if stop >= 0 else n + stop, n - 1)
        expected = [(p, newest[p]) for p in range(lo, hi + 1)]
        got = [(r.position, r.member) for r in keyed.recent_items(changes, start, stop).where("key = 'recent:k'").orderBy("position").collect()]
        assert got == expected, (start, stop)


def test_sums_of_tiny_and_huge_values_are_exact(spark):
    deltas = [1e-13, 1e-13, 1e27, 1.5, -1e27, 3e40]
    counters = log(spark, [("views:a", "incr", None, d, i, None) for i, d in enumerate(deltas)])
    balances = [r.balance for r in keyed.running_counters(counters).orderBy("seq").collect()]
    assert balances == [1e-13, 2e-13, 1e27, 1e27, 1.5 + 2e-13, 3e40]
    changes = [("rank:a", "zadd", "x", 1e27, 0, None)] + [("rank:a", "zincr", "x", d, i, None) for i, d in enumerate([0.1, 0.2, -1e27])]
    changes += [("rank:a", "zincr", "y", 1e-13, 9, None)] * 2
    scores = {r.member: r.score for r in keyed.sorted_set_scores(log(spark, changes)).collect()}
    assert scores == {"x": 0.3, "y": 2e-13}
