"""From a raw text corpus to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir): the documents that the stage before it kept, and the folder of the corpus tables.
All stages but the last return documents again, with the same columns. Where a stage needs columns of its own, it keeps the
document as one struct beside them, so that no name can clash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import near_duplicates, packing, quality_classifier, quality_rules, repeated_passages
from shoplens.llm.storage import numbered, read_table, small_side, stored


def keep_sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    rules = quality_rules.default_rules(quality_rules.measures(F.col("text")))
    rows = docs.select(F.struct("*").alias("document"), "text")
    judged = quality_rules.apply_rules(rows, quality_rules.order_rules(docs.select("text"), rules))
    return judged.where("failed_rule is null").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good, as learned from the labelled part of the raw corpus."""
    model = quality_classifier.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each class of exact and near copies.

    Rows are compared one by one: of those that repeat a doc_id, copies go and different texts stay. Documents without a
    doc_id can't be compared and stay.
    """
    rows = numbered(docs.select(F.struct("*").alias("document")))
    compared = rows.where("document.doc_id is not null").select(F.col("row").alias("doc_id"), "document.text")
    classes = near_duplicates.duplicate_classes(compared).withColumnRenamed("doc_id", "row")
    members = stored(classes.join(rows.select("row", "document.doc_id"), "row"))
    first = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    copies = members.join(first, "row", "left_anti").select("row")
    return rows.join(small_side(copies), "row", "left_anti").select("document.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts. A character that a cut splits goes as well."""
    rows = numbered(docs.select(F.struct("*").alias("document")))
    cut = repeated_passages.cut_documents(rows.select("row", "document.doc_id", "document.text"))
    left = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    joined = rows.join(cut.select("row", left.alias("text_left")), "row", "left")
    text = F.coalesce("text_left", "document.text")
    changed = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return joined.select(*(changed.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its tokens, two bytes each, and its place in training sequences of 2048 tokens.

    ``packing.sequences`` joins the result to whole sequences. Null and empty texts have just the end token.
    """
    return packing.pack(packing.token_pieces(docs, packing.rank_file(), token_bytes=2))


STAGES = [
    ("quality rules", keep_sound_documents),
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table. Each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
