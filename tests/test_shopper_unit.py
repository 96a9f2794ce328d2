"""Purchases, searches, recommendations, retention and labels on small rows, all made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoplens.operators import ads, asof, baskets, behaviour, classify, recommend, search

T0 = datetime(2026, 3, 1, 23, 50)
ACTION = (
    "action_id long, session_id string, user_id long, date string, action_time string, search_keyword string, "
    "click_product_id long, order_product_ids string, pay_product_ids string"
)


def actions(spark, rows):
    """rows: (session, minutes after T0, {column: value}), numbered from 0 in this order unless they say otherwise."""
    full = []
    for i, (session, minutes, given) in enumerate(rows):
        at = T0 + timedelta(minutes=minutes)
        row = {"action_id": i, "session_id": session, "user_id": 1, "date": f"{at:%Y-%m-%d}", "action_time": f"{at:%Y-%m-%d %H:%M:%S}"} | given
        full.append(tuple(row.get(c.split()[0]) for c in ACTION.split(", ")))
    return spark.createDataFrame(full, ACTION)


def test_purchases_are_credited_to_the_last_ad(spark):
    hour = 60
    # user, minutes after T0, partition, offset, ad
    clicked = [(1, 0, 0, 1, 10), (1, 5, 0, 2, 11), (1, 5, 1, 1, 12), (1, 5, 1, 0, 13), (2, 0, 0, 3, 20), (3, 61, 0, 4, 30)]
    clicks = spark.createDataFrame(
        [(u, T0 + timedelta(minutes=m), p, o, a) for u, m, p, o, a in clicked],
        "user_id long, event_time timestamp, kafka_partition int, kafka_offset long, ad_id long",
    )
    paid = {"pay_product_ids": ",7"}
    made = actions(
        spark,
        [
            ("a", 0, paid),  # at the very time of the click
            ("a", 5, paid),  # three clicks at once: the highest partition, then offset
            ("b", 24 * hour, paid | {"user_id": 2}),  # exactly at the end of the window
            ("c", 24 * hour + 1, paid | {"user_id": 2}),  # just after it
            ("d", 60, paid | {"user_id": 3}),  # before the click
            ("e", 60, paid | {"user_id": 4}),
            ("e", 60, paid | {"user_id": None}),
            ("e", 60, {"pay_product_ids": ","}),
            ("e", 60, paid | {"action_time": "2026-03-01 24:00:00"}),
            ("a", 0, paid | {"action_id": 0}),  # delivered again
        ],
    )
    found = {r.action_id: r.ad_id for r in ads.attribute_purchases(ads.purchases(made), clicks).collect()}
    assert found == {0: 10, 1: 12, 2: 20, 3: None, 4: None, 5: None}


def test_newest_fact_of_a_busy_key_equals_a_plain_search(spark):
    rng = random.Random(2)
    times = [T0 + timedelta(seconds=rng.randint(0, 40_000)) for _ in range(900)]
    facts = [(rng.choice([1, 1, 1, 2]), t, i) for i, t in enumerate(times[:600])]
    asked = [(rng.choice([1, 2, 3, None]), t, i) for i, t in enumerate(times[600:])]
    found = asof.newest_before(
        spark.createDataFrame(asked, "k long, at timestamp, id long"), spark.createDataFrame(facts, "k long, t timestamp, n long"), "k", "at", "t", ["n"]
    )
    rows = {r.id: r.fact and (r.fact.t, r.fact.n) for r in found.collect()}
    assert rows == {i: max(((t, n) for k2, t, n in facts if k2 == k and t <= at), default=None) for k, at, i in asked}


@pytest.mark.parametrize("block", [2, 1000])
def test_pairs_of_baskets(spark, block):
    rows = [("s1", "1,2,3"), ("s1", "2,,x,03"), ("s2", "2,1"), ("s2", "2,1"), ("s3", "4"), ("s4", ","), ("s5", None), ("s6", ",".join(map(str, range(1, 30))))]
    log = spark.createDataFrame(rows, "session_id string, pay_product_ids string")
    held = [{1, 2, 3}, {1, 2}, {4}, set(range(1, 30))]
    count = Counter(p for b in held for p in b)
    both = Counter((a, b) for basket in held for a in basket for b in basket if a < b)
    expected = {(a, b, count[a], count[b], n, n * 4 / (count[a] * count[b])) for (a, b), n in both.items()}
    pairs = baskets.frequent_pairs(baskets.baskets(log), block=block)
    assert sorted(tuple(r) for r in pairs.collect()) == sorted(expected)


def test_searches_lead_to_what_follows_them(spark):
    shoe, click = {"search_keyword": "shoe"}, {"click_product_id": 5}
    rows = [
        ("a", 0, click),  # before any search
        ("a", 1, shoe | {"click_product_id": 6}),  # a search doesn't follow itself
        ("a", 2, {"search_keyword": "Shoe "}),
        ("a", 2, click),  # the same second: the higher action id comes later
        ("a", 15, {"pay_product_ids": "1"}),  # past midnight
        ("a", 16, shoe),
        ("a", 17, {"order_product_ids": ",", "search_keyword": ""}),
        ("b", 0, shoe),
        ("b", 1, {"order_product_ids": "3,"}),
        ("b", 1, {"order_product_ids": "3,", "action_id": 8}),
        ("b", 2, click | {"action_time": None}),
    ]
    found = {tuple(r) for r in behaviour.search_conversion(actions(spark, rows)).collect()}
    assert found == {("shoe", 3, 0, 1, 0), ("Shoe ", 1, 1, 0, 1)}


def test_retention_counts_days_since_the_first(spark):
    days = [(1, "2026-02-27"), (1, "2026-03-01"), (1, "2026-03-01"), (2, "2026-02-27"), (3, "2026-03-01"), (None, "2026-02-01")]
    days += [(2, "2026-02-30"), (2, "2026-3-1"), (3, "yesterday")]
    found = behaviour.user_retention(spark.createDataFrame(days, "user_id long, date string")).collect()
    first = date(2026, 2, 27)
    assert {tuple(r) for r in found} == {(first, 0, 2, 2), (first, 2, 2, 1), (date(2026, 3, 1), 0, 1, 1)}


def test_search_ranks_rare_words_first(spark):
    names = ["Red Shoe", "red red shoe", "Blue shoe", "the 雨衣", None, "Shoe", *["shoe box"] * 30]
    products = spark.createDataFrame(list(enumerate(names)), "product_id long, product_name string")
    dictionary = spark.createDataFrame([("雨衣", "main"), ("the", "stop")], "word string, kind string")
    typed = ["red shoe", "Shoe, RED!", "the", "雨衣", "boot", "shoe", "shoe"]
    found = search.search_products(spark.createDataFrame([(k,) for k in typed], "search_keyword string"), products, dictionary).collect()
    top = {k: [(r.product_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.search_keyword == k] for k in set(typed)}
    red, shoe = math.log(36 / 3), math.log(36 / 35)
    assert top["red shoe"] == top["Shoe, RED!"] and len(top["red shoe"]) == 10 and top["the"] == top["boot"] == []
    assert top["red shoe"][:4] == [(1, round(2 * red + shoe, 6)), (0, round(red + shoe, 6)), (2, round(shoe, 6)), (5, round(shoe, 6))]
    assert top["雨衣"] == [(3, round(math.log(36 / 2), 6))]
    assert [p for p, _ in top["shoe"]] == [0, 1, 2, 5, 6, 7, 8, 9, 10, 11]


def test_labels_of_a_small_corpus(spark):
    docs = [(0, "good good fun"), (0, "fun"), (1, "bad"), (1, "Bad fun"), (1, ""), (2, "fun good good"), (0, None)]
    rows = classify.predict_labels(spark.createDataFrame(docs, "label int, sentence string")).collect()
    read = [(label, s.lower().split()) for label, s in docs if s is not None]
    counts = {c: Counter(w for label, ws in read if label == c for w in ws) for c in (0, 1, 2)}
    assert len(rows) == len(docs)
    for r in rows:
        if r.sentence is None:
            assert r.predicted_label is None and r.score is None
            continue
        scores = {
            c: math.log(sum(label == c for label, _ in read) / len(read))
            + sum(math.log((n[w] + 1) / (sum(n.values()) + 3)) for w in r.sentence.lower().split())
            for c, n in counts.items()
        }
        best = min(scores, key=lambda c: (-round(scores[c], 9), c))
        assert r.predicted_label == best and abs(r.score - scores[best]) < 1e-9


def test_equal_scores_go_to_the_smaller_label(spark):
    docs = spark.createDataFrame([(4, "a b b"), (3, "a a b"), (3, "c"), (4, "c"), (5, "x")], "label int, sentence string")
    found = {r.sentence: r.predicted_label for r in classify.predict_labels(docs).collect()}
    assert found["c"] == 3


def test_recommendations_follow_tastes_and_leave_out_what_was_bought(spark):
    rng = random.Random(8)
    # Two groups of users, each with its own 20 products; product 0 is everybody's favourite.
    seen, kept_back = [], {}
    for user in range(80):
        own = rng.sample(range(1 + 20 * (user % 2), 21 + 20 * (user % 2)), 9)
        kept_back[user] = own.pop()
        seen += [(user + 10**12, p, 1, int(i < 4)) for i, p in enumerate(own)] + [(user + 10**12, 0, 0, 1)]
    table = spark.createDataFrame(seen, "user_id long, product_id long, clicks long, purchases long")
    rows = recommend.recommend(table, best=8, rank=4).collect()
    bought = {(u, p) for u, p, _, paid in seen if paid}
    assert not bought & {(r.user_id, r.product_id) for r in rows}
    suggested = {(r.user_id - 10**12, r.product_id) for r in rows}
    popular = [p for p, _ in Counter(p for _, p, _, _ in seen).most_common()]
    by_popularity = {(u, p) for u in kept_back for p in [p for p in popular if (u + 10**12, p) not in bought][:8]}
    hits = [len(set(kept_back.items()) & found) for found in (suggested, by_popularity)]
    assert hits[0] > 1.2 * hits[1]


def test_favourites_are_the_best_of_all_products_not_bought():
    rng = np.random.default_rng(3)
    tastes = rng.normal(size=(50, 4)).astype(np.float32)
    features = (rng.normal(size=(3000, 4)) * rng.exponential(size=(3000, 1)) ** 3).astype(np.float32)
    scores = tastes @ features.T
    # The first user bought everything but 5 products, the others what they would like best.
    bought = [np.arange(5, 3000), *np.argsort(-scores[1:], axis=1)[:, :20]]
    users = pd.DataFrame({"id": np.arange(50) + 7, "features": list(tastes), "bought": bought})
    found = recommend._Favourites(next(next(recommend._user_blocks(iter([users]))).itertuples()), 10)
    for part in np.array_split(rng.permutation(3000), 2):
        part = part[np.argsort(-np.linalg.norm(features[part], axis=1))]
        found.add(part.astype(np.int32), features[part])
    for user, own in enumerate(bought):
        scores[user, own] = -np.inf
    expected = {(u + 7, int(p)) for u in range(50) for p in np.argsort(-scores[u])[:10] if scores[u, p] > -np.inf}
    assert set(zip(found.rows().user, found.rows().item, strict=True)) == expected
    assert len(expected) == 5 + 49 * 10


def test_nothing_seen_or_typed(spark):
    log = actions(spark, [("a", 0, {})]).where(F.lit(False))
    assert recommend.recommend(recommend.interactions(log)).count() == 0
    assert baskets.frequent_pairs(baskets.baskets(log)).count() == 0
    assert behaviour.search_conversion(log).count() == behaviour.user_retention(log).count() == 0


def test_buyers_are_scored_against_each_other(spark):
    days = [("a", 0, {"user_id": u, "pay_product_ids": ids}) for u, ids in [(1, "1"), (1, "2,2"), (2, "1,2,3"), (3, "x"), (None, "1")]]
    days += [("b", 15, {"user_id": 4, "pay_product_ids": "9"}), ("b", 15, {"user_id": 4, "pay_product_ids": "9", "action_id": 5})]
    found = {r.user_id: tuple(r)[2:] for r in behaviour.customer_value(actions(spark, days)).collect()}
    assert found == {1: (2, 2, 1, 4, 2), 2: (1, 3, 1, 1, 4), 4: (1, 1, 4, 1, 1)}


def test_orders_stay_open_until_paid(spark):
    rows = [
        ("a", 0, {"order_product_ids": "1,2"}),
        ("b", 5, {"pay_product_ids": "1"}),  # in another session
        ("b", 5, {"order_product_ids": "1"}),  # the same second, but later by its id
        ("b", 6, {"order_product_ids": "3", "pay_product_ids": "3"}),
        ("c", 7, {"order_product_ids": "2,,x"}),
        ("c", 8, {"order_product_ids": "2", "user_id": None}),
    ]
    products = spark.createDataFrame([(2, "Lamp")], "product_id long, product_name string")
    found = {tuple(r) for r in behaviour.unpaid_orders(actions(spark, rows), products).collect()}
    assert found == {(1, 1, None, 1, T0 + timedelta(minutes=5)), (1, 2, "Lamp", 2, T0 + timedelta(minutes=7))}
