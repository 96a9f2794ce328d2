"""Packed key=value records: first-match get and set rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions import packed


def test_get_and_set(spark):
    # Made-up records for the test, with deliberately malformed pairs.
    df = spark.createDataFrame([("a=|b=1=2|c=3|a=5|c=4||",), ("x=1",)], "r string")
    row = df.select(
        packed.get_field(F.col("r"), "a").alias("a"),
        packed.get_field(F.col("r"), "b").alias("b"),
        packed.get_field(F.col("r"), "c").alias("c"),
        packed.get_field(F.col("r"), "z").alias("z"),
        packed.set_field(F.col("r"), "c", F.lit("9")).alias("set_c"),
        packed.set_field(F.col("r"), "z", F.lit("9")).alias("set_z"),
    ).first()
    assert row.a == "5"  # "a=" has one part, the later "a=5" matches
    assert row.b is None  # three parts
    assert row.c == "3"  # first match wins
    assert row.z is None
    assert row.set_c == "a=|b=1=2|c=9|a=5|c=4"  # first match replaced, trailing empty fields dropped
    assert row.set_z == "a=|b=1=2|c=3|a=5|c=4"  # an absent key is never added


def test_round_trip(spark):
    df = spark.createDataFrame([("s1", "k1,k2", None)], "id string, kw string, cats string")
    rec = df.select(packed.pack({"sessionid": F.col("id"), "searchKeywords": F.col("kw"), "clickCategoryIds": F.col("cats")}).alias("r"))
    row = rec.select("r", packed.get_field(F.col("r"), "searchKeywords").alias("kw"), packed.get_field(F.col("r"), "clickCategoryIds").alias("cats")).first()
    assert row.r == "sessionid=s1|searchKeywords=k1,k2|clickCategoryIds="
    assert row.kw == "k1,k2" and row.cats is None
    again = rec.select(packed.set_fields(F.col("r"), {"searchKeywords": F.lit("k3"), "sessionid": F.lit("s2")}).alias("r")).first().r
    assert again == "sessionid=s2|searchKeywords=k3|clickCategoryIds="
