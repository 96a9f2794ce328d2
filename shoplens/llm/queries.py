"""The operators applied to the corpus tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    language_model,
    near_duplicates,
    packing,
    periodic_runs,
    permutation_index,
    quality_classifier,
    quality_rules,
    repeated_passages,
    subwords,
    token_counts,
    toxicity,
    web_archive,
    whitening,
)
from shoplens.llm.storage import numbered, read_table


def _fold(doc_id: str, folds: int) -> Column:
    """The document's fold: a fixed pseudo-random number below ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ordered = quality_rules.order_rules(docs, quality_rules.default_rules(quality_rules.measures(F.col("text"))))
    found = quality_rules.measures(F.col("text"))
    counted = docs.select("doc_id", *[found[k].alias(k) for k in ("words", "lines", "n_symbols", "n_capitals", "n_chars")])
    measured = {k: F.col(k) for k in found} | {"n_words": F.col("words.n_words")}
    rules = {rule.name: rule for rule in quality_rules.default_rules(measured)}
    base = [rule.name for rule in quality_rules.base_rules(measured)]
    judged = quality_rules.apply_rules(counted, [rules[rule.name] for rule in ordered])
    base_failed = F.lit(False)
    for name in base:
        base_failed = base_failed | rules[name].rejects
    return judged.select(
        "doc_id",
        "words.n_words",
        "words.word_chars",
        "n_symbols",
        "lines.n_dup_lines",
        "words.n_repeat_words",
        base_failed.alias("base_failed"),
        F.col("failed_rule").isNull().alias("kept"),
        "failed_rule",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(_fold("doc_id", 4) != 2)
    model = quality_classifier.fit(docs, labels)
    scored = docs.select(
        "doc_id",
        (_fold("doc_id", 4) == 2).alias("held_out"),
        quality_classifier.quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = packing.token_pieces(docs, packing.rank_file())
    checked = pieces.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), F.crc32("tokens").alias("ids_crc32")
    )
    return packing.pack(checked)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document once every passage of 200 bytes or more that occurs again is removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = numbered(docs)
    cut = repeated_passages.cut_documents(docs).withColumn("cut_sha256", F.sha2("kept", 256)).drop("doc_id", "kept")
    whole = docs.select("row", "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256"))
    return whole.join(cut, "row", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    index = permutation_index.build_index(vectors, copies=21)
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return permutation_index.search(index, queries, 20)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every web page to WARC archives, read the archives back and describe each record."""
    archive = web_archive.write_archive(read_table(spark, sf_dir, "pages"))
    records = web_archive.read_archive(spark, archive)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(_fold("doc_id", 5) != 0)
    model = toxicity.fit(docs, labels)
    scored = docs.select(
        "doc_id",
        (_fold("doc_id", 5) == 0).alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log-probability of each document under a language model learned outside the held-out fold."""
    docs = read_table(spark, sf_dir, "documents")
    return language_model.score_documents(docs, _fold("doc_id", 7) == 2)


def sampled_subwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two different random subword segmentations of every document, with the digest of the text they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model_file = subwords.model_file()
    samples = subwords.sampled_encodings(docs, model_file, k=2)
    return samples.select(
        "doc_id",
        "sample",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2(subwords.decoded(F.col("ids"), model_file), 256).alias("decoded_sha256"),
        "log_prob",
        "noisy_log_prob",
        "log_inclusion",
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """The periodic stretches of words of every document, the most repetitive one, and digests of all and of what is left."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The quotients of such small numbers are equal as doubles only if they are equal.
    ranked = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    top = found.withColumn("top", F.array_max(ranked)["run"])
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = token_counts.add_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, a row each."""
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    explained = F.array(*map(F.lit, model.explained)).cast("array<double>")
    parts = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
