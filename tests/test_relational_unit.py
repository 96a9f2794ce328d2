"""Set operations, counts, paging and id lookups on small lists."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.operators import relational


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x long")


def xs(df):
    return sorted(r.x for r in df.collect())


def test_set_operations(spark):
    a, b = ints(spark, [1, 2, 3, 4]), ints(spark, [3, 4, 5, 6, 5])
    assert xs(relational.distinct_rows(b)) == [3, 4, 5, 6]
    assert relational.union_all(a, b).count() == 9
    assert xs(relational.intersect_rows(a, b)) == [3, 4]
    assert xs(relational.subtract_rows(a, b)) == [1, 2]
    assert xs(relational.subtract_rows(b, a)) == [5, 5, 6]  # duplicates among the rest are kept


def test_subtract_matches_nulls(spark):
    a = spark.createDataFrame([(None,), (None,), (1,)], "x long")
    b = spark.createDataFrame([(None,)], "x long")
    assert [r.x for r in relational.subtract_rows(a, b).collect()] == [1]


def test_counts_and_sums(spark):
    b = ints(spark, [3, 4, 5, 6, 5])
    assert ints(spark, [1, 2, 3, 4]).count() == 4
    counts = {r.x: r["count"] for r in relational.count_by(b, ["x"]).collect()}
    assert counts[5] == 2
    assert relational.total(ints(spark, [1, 2, 3, 4]), "x").first().total == 10
    assert relational.total(ints(spark, []), "x").first().total is None
    pairs = spark.createDataFrame([(1, 2), (1, 4), (3, 5)], "k long, v long")
    assert sorted(tuple(r) for r in relational.sum_by(pairs, ["k"], "v").collect()) == [(1, 6), (3, 5)]


def test_paginate(spark):
    ids = ints(spark, [4, 0, 3, 1, 2])
    rows = relational.paginate(ids, [F.col("x")], page=2, size=2).collect()
    assert [(r.x, r.total) for r in rows] == [(2, 5), (3, 5)]
    assert relational.paginate(ids, [F.col("x")], page=4, size=2).count() == 0


def test_sort_with_lookup(spark):
    ids = spark.createDataFrame([(33,), (22,), (55,), (11,), (22,), (99,)], "id long")
    names = spark.createDataFrame([(11, "a"), (22, "b"), (33, "c"), (55, "d")], "id long, name string")
    rows = relational.sort_with_lookup(ids, names, "id", ["name"]).collect()
    assert [(r.position, r.id, r.name) for r in rows] == [
        (1, 11, "a"), (2, 22, "b"), (3, 22, "b"), (4, 33, "c"), (5, 55, "d"), (6, 99, None)
    ]


def test_catalog_tables(spark):
    from shoplens.sources.catalog import catalog_table

    t = catalog_table(spark, "tmp_pairs", rows=[(1, "a"), (2, "b")], schema="id long, name string")
    assert t.count() == 2
    assert spark.sql("SELECT name FROM tmp_pairs WHERE id = 2").first().name == "b"
