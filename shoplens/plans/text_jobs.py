"""Text jobs over the note log (``note_lines``), the labelled corpus (``review_corpus``) and the
segmentation dictionary (``seg_dictionary``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import classify, text
from shoplens.runtime import table, work_dir

NOTE_COLUMNS = ["id", "name", "type", "introduce"]


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word of the note log split at commas and spaces."""
    return text.word_count(table(spark, base_dir, "note_lines"))


def read_delimited_notes(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The note log as four string columns; lines with fewer than four fields are written to a
    quarantine table and left out."""
    rows, quarantine = text.read_delimited(table(spark, base_dir, "note_lines"), NOTE_COLUMNS)
    quarantine.write.mode("overwrite").parquet(quarantine_dir or work_dir(spark, "note_quarantine"))
    return rows


def explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-delimited piece of each corpus sentence, with its label."""
    return text.explode_tokens(table(spark, base_dir, "review_corpus"))


def tokenize_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each corpus row with its lower-cased white-space tokens."""
    return text.tokenize(table(spark, base_dir, "review_corpus")).select("label", "sentence", "tokens")


def term_frequencies(spark: SparkSession, base_dir: str, num_features: int = 20) -> DataFrame:
    """Term counts per document hashed into ``num_features`` buckets."""
    return text.term_frequencies(text.documents(table(spark, base_dir, "review_corpus")), num_features)


def hashed_tf_idf(spark: SparkSession, base_dir: str, num_features: int = 20) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency, per document and bucket."""
    return text.hashed_tf_idf(text.documents(table(spark, base_dir, "review_corpus")), num_features)


def fit_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Document frequency and inverse document frequency of every corpus term."""
    return text.document_frequencies(text.documents(table(spark, base_dir, "review_corpus")))


def tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every term in every corpus document."""
    return text.tf_idf(text.documents(table(spark, base_dir, "review_corpus")))


def corpus_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary segmentation of the corpus with stop words removed: token counts."""
    return text.segment_corpus(table(spark, base_dir, "review_corpus"), table(spark, base_dir, "seg_dictionary"))


def review_label_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each corpus document with the label that its words suggest, as learned from the whole corpus."""
    docs = text.documents(table(spark, base_dir, "review_corpus")).select("label", "sentence")
    return classify.predict_labels(docs)
