"""Labels predicted from words: a naive Bayes model whose counts stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.relational import with_totals
from shoplens.operators.text import tokens

#: Scores are added up as decimals, so that a sum doesn't depend on its order and equal scores are equal.
SCORE = "decimal(38,18)"


def predict_labels(docs: DataFrame, learned: DataFrame | None = None, label: str = "label", col: str = "sentence") -> DataFrame:
    """``docs`` with ``predicted_label``, the likeliest label for the words of ``col``, and its ``score``.

    The model is learned from the labelled documents ``learned``, by default ``docs`` themselves. A label's score is the
    logarithm of its share of the documents plus, for every word, that of the word's share of the label's words, where
    each of the V words known counts once more. Ties go to the smaller label. A document without words gets the commonest
    label.

    Equal texts are scored once. A label has a term of its own only for words that it was seen with, so a document's words
    meet the labels that have them, and what all other words add follows from their number.
    """
    learned = (docs if learned is None else learned).where(F.col(label).isNotNull() & F.col(col).isNotNull())
    words = learned.select(F.col(label).alias("_label"), F.explode(tokens(F.col(col))).alias("term"))
    counts = words.groupBy("_label", "term").agg(F.count("*").alias("n"))
    size = counts.groupBy("_label").agg(F.sum("n").alias("size"))
    labels = learned.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("docs")).join(size, "_label", "left")
    # One row of all labels, each with its prior and the logarithm that every word costs it.
    total = labels.agg(F.sum("docs").alias("all_docs"), F.collect_list(F.struct("_label", "docs", "size")).alias("labels"))
    total = with_totals(total, counts.agg(F.count_distinct("term").alias("vocabulary")))
    known = F.transform(
        "labels",
        lambda x: F.struct(
            x["_label"].alias("label"),
            F.ln(x["docs"] / F.col("all_docs")).alias("prior"),
            F.when(F.col("vocabulary") > 0, F.ln(F.coalesce(x["size"], F.lit(0)) + F.col("vocabulary"))).otherwise(0.0).alias("cost"),
        ),
    )
    total = total.select(known.alias("known"))

    keyed = docs.withColumn("_text", F.sha2(F.col(col), 256))
    texts = keyed.where(F.col(col).isNotNull()).groupBy("_text").agg(F.first(tokens(F.col(col))).alias("terms"))
    seen = texts.select("_text", F.explode("terms").alias("term")).groupBy("_text", "term").agg(F.count("*").alias("times"))
    gain = (F.col("times") * F.ln(F.col("n") + 1)).cast(SCORE)
    gains = seen.join(counts, "term").groupBy("_text", "_label").agg(F.sum(gain).alias("gain"))
    base = with_totals(texts.select("_text", F.size("terms").alias("length")), total).select("_text", "length", F.inline("known"))
    scores = base.withColumnRenamed("label", "_label").join(gains, ["_text", "_label"], "left")
    score = (F.col("prior") - F.col("length") * F.col("cost")).cast(SCORE) + F.coalesce("gain", F.lit(0).cast(SCORE))
    best = scores.groupBy("_text").agg(F.max(F.struct(score.alias("score"), (-F.col("_label")).alias("label"))).alias("best"))
    return keyed.join(best, "_text", "left").select(
        *docs.columns, (-F.col("best.label")).alias("predicted_label"), F.col("best.score").cast("double").alias("score")
    )
