"""Text analytics: word counts, delimited logs, tokens, term frequencies, TF-IDF and dictionary
segmentation of Han text.

Tokenising is done with built-in string and array functions inside each row; counting and
document frequencies are ``groupBy`` aggregates with map-side combining. Feature hashing and
inverse document frequency use Spark ML's ``HashingTF`` and ``IDF``.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE = r"\s+"
# Han runs, and runs of other letters or digits.
HAN_RUN = r"\p{IsHan}+"
SEGMENT_RUN = r"(\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+)"


def split_nonempty(col: Column, pattern: str) -> Column:
    """Split at a regex and drop empty pieces."""
    return F.filter(F.split(col, pattern), lambda p: p != "")


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of every piece of the lines split at commas and spaces (empty pieces dropped)."""
    words = lines.select(F.explode(split_nonempty(F.col(col), "[, ]")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def read_delimited(lines: DataFrame, columns: list[str], col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split each line at every comma (no quoting, trailing empty fields kept).

    Returns (rows, quarantine): lines with at least ``len(columns)`` fields become rows of the
    first fields; shorter lines go to quarantine unchanged.
    """
    fields = F.split(F.col(col), ",", -1)
    n = len(columns)
    enough = F.size(fields) >= n
    with_fields = lines.withColumn("_fields", fields)
    rows = with_fields.where(enough).select(*[F.get(F.col("_fields"), i).alias(c) for i, c in enumerate(columns)])
    quarantine = with_fields.where(~enough).select(F.col(col).alias("line"))
    return rows, quarantine


def explode_tokens(docs: DataFrame, col: str = "sentence", sep: str = " ", keep: tuple[str, ...] = ("label",)) -> DataFrame:
    """One row per non-empty piece of the text split at ``sep`` (a literal character)."""
    pattern = "[" + sep.replace("\\", "\\\\").replace("]", "\\]") + "]"
    return docs.select(*keep, F.explode(split_nonempty(F.col(col), pattern)).alias("token"))


def tokens(col: Column) -> Column:
    """Lower-cased maximal runs of non-white-space characters; empty array for null text."""
    return F.coalesce(split_nonempty(F.lower(col), WHITESPACE), F.array().cast("array<string>"))


def tokenize(docs: DataFrame, col: str = "sentence") -> DataFrame:
    return docs.withColumn("tokens", tokens(F.col(col)))


def documents(corpus: DataFrame, col: str = "sentence") -> DataFrame:
    """Corpus rows with text: each row is one document, repeats included."""
    return corpus.where(F.col(col).isNotNull())


def document_frequencies(docs: DataFrame, col: str = "sentence") -> DataFrame:
    """Per term: documents containing it and ``idf = ln((N + 1) / (doc_freq + 1))``.

    N is counted in the same job as the frequencies: a one-row aggregate joined by a constant key
    (a broadcast of one row).
    """
    distinct_terms = docs.select(F.explode(F.array_distinct(tokens(F.col(col)))).alias("term"))
    freq = distinct_terms.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    joined = freq.withColumn("_one", F.lit(1)).join(F.broadcast(n_docs), "_one")
    idf = F.ln((F.col("_n") + 1).cast("double") / (F.col("doc_freq") + 1).cast("double"))
    return joined.select("term", "doc_freq", idf.alias("idf"))


def tf_idf(docs: DataFrame, col: str = "sentence", keep: tuple[str, ...] = ("label", "sentence")) -> DataFrame:
    """Per document and distinct term: raw count, idf and their product (unnormalised).

    Documents get a row id right after the scan (stable on recomputation), terms are counted per
    (document, term) with map-side combining, weighted by a join on term, and the document's
    columns are joined back by id, so long texts are not copied once per term.
    """
    with_id = docs.withColumn("_doc", F.monotonically_increasing_id())
    terms = with_id.select("_doc", F.explode(tokens(F.col(col))).alias("term"))
    tf = terms.groupBy("_doc", "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = document_frequencies(docs, col).select("term", "idf")
    weighted = tf.join(idf, "term")
    out = weighted.join(with_id.select("_doc", *keep), "_doc")
    return out.select(*keep, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def hashed_term_frequencies(docs: DataFrame, num_features: int = 20, col: str = "sentence") -> DataFrame:
    """Adds ``features``: term counts hashed into ``num_features`` buckets (MurmurHash3, seed 42)."""
    tokenizer = RegexTokenizer(inputCol=col, outputCol="_terms", pattern=WHITESPACE, gaps=True, toLowercase=True, minTokenLength=1)
    hashing = HashingTF(inputCol="_terms", outputCol="features", numFeatures=num_features)
    return hashing.transform(tokenizer.transform(docs)).drop("_terms")


def explode_buckets(featured: DataFrame, vector_col: str, keep: tuple[str, ...], value_name: str) -> DataFrame:
    """One row per non-zero bucket of a vector column."""
    arr = vector_to_array(F.col(vector_col))
    return featured.select(*keep, F.posexplode(arr).alias("bucket", value_name)).where(F.col(value_name) != 0)


def term_frequencies(docs: DataFrame, num_features: int = 20, keep: tuple[str, ...] = ("label", "sentence")) -> DataFrame:
    """Per document and non-empty hash bucket: the number of term occurrences in it."""
    featured = hashed_term_frequencies(docs, num_features)
    out = explode_buckets(featured, "features", keep, "term_count")
    return out.select(*keep, F.col("bucket").cast("int"), F.col("term_count").cast("bigint"))


def hashed_tf_idf(docs: DataFrame, num_features: int = 20, keep: tuple[str, ...] = ("label", "sentence")) -> DataFrame:
    """Hashed term counts weighted by Spark ML's IDF (``ln((N+1)/(df+1))``), unnormalised.

    ``IDF.fit`` aggregates the per-bucket document frequencies on the executors; only the
    ``num_features`` weights reach the driver.
    """
    featured = hashed_term_frequencies(docs, num_features)
    weights = [0.0] * num_features  # of an empty corpus, on which no model can be fitted
    if not featured.isEmpty():
        model = IDF(inputCol="features", outputCol="_weighted", minDocFreq=0).fit(featured)
        weights = [float(w) for w in model.idf.toArray()]
    idf_col = F.element_at(F.array(*[F.lit(w) for w in weights]), F.col("bucket") + 1)
    counts = explode_buckets(featured, "features", keep, "term_count")
    return counts.select(
        *keep,
        F.col("bucket").cast("int"),
        F.col("term_count").cast("bigint"),
        idf_col.alias("idf"),
        (F.col("term_count") * idf_col).alias("weight"),
    )


def dictionary_pieces(runs: DataFrame, words: DataFrame) -> DataFrame:
    """(run, tokens) for each distinct Han run: every dictionary word in it, overlaps included, and each character that no
    such word covers.

    All pieces that are as long as some word are looked up by a join. Of the dictionary only the lengths of its words, a
    few numbers, come to the driver.
    """
    sizes = sorted({1} | {r.size for r in words.select(F.length("word").alias("size")).distinct().collect()})
    # Each run becomes many rows, so the small table of runs is dealt out to all tasks by its ids.
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = runs.select("run").distinct().withColumn("id", F.monotonically_increasing_id()).repartition(tasks, "id")
    # A run's text goes along with its first character only.
    chars = numbered.select("id", "run", F.posexplode(F.split("run", "")).alias("at", "char"))
    chars = chars.select("id", "at", "char", F.when(F.col("at") == 0, F.col("run")).alias("run"))
    in_order = Window.partitionBy("id").orderBy("at")
    ahead = chars.withColumn("ahead", F.collect_list("char").over(in_order.rowsBetween(0, sizes[-1] - 1)))
    pieces = ahead.select("id", "at", "run", "ahead", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    pieces = pieces.where(F.col("size") <= F.size("ahead")).select(
        "id", "at", "run", "size", F.array_join(F.slice("ahead", F.lit(1), F.col("size")), "").alias("piece")
    )
    found = pieces.join(words.select(F.col("word").alias("piece"), F.lit(True).alias("known")), "piece", "left")
    # A character is covered if a word that starts at or before it ends behind it.
    end = F.max(F.when(F.col("known"), F.col("at") + F.col("size"))).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    ends = found.where(F.col("known") | (F.col("size") == 1)).withColumn("end", end)
    token = F.when(F.col("known") | F.col("end").isNull() | (F.col("end") <= F.col("at")), F.col("piece"))
    return ends.groupBy("id").agg(F.max("run").alias("run"), F.collect_list(token).alias("tokens")).drop("id")


def segment(texts: DataFrame, dictionary: DataFrame, col: str, keep: tuple[str, ...]) -> DataFrame:
    """One row (``keep``..., token) for each token of each text that is not a stop word.

    Texts are cut into Han runs and runs of other letters or digits. Han runs are segmented by the dictionary (kinds
    ``main`` and ``ext``), other runs are lower-cased whole tokens. Stop words (kind ``stop``) are compared in lower case.
    """
    entries = dictionary.select(F.trim(F.col("word")).alias("word"), "kind").where(F.col("word") != "")
    words = entries.where(F.col("kind").isin("main", "ext")).select("word").distinct()
    stops = entries.where(F.col("kind") == "stop").select(F.lower("word").alias("token")).distinct()
    runs = texts.select(*keep, F.explode(F.regexp_extract_all(F.col(col), F.lit(SEGMENT_RUN), F.lit(1))).alias("run"))
    pieces = dictionary_pieces(runs.where(F.col("run").rlike("^" + HAN_RUN + "$")), words)
    tokens = F.coalesce(F.col("tokens"), F.array(F.lower("run")))
    return runs.join(pieces, "run", "left").select(*keep, F.explode(tokens).alias("token")).join(stops, "token", "left_anti")


def segment_corpus(corpus: DataFrame, dictionary: DataFrame, col: str = "sentence") -> DataFrame:
    """Segment every text and count tokens: occurrences and documents containing each token."""
    docs = documents(corpus, col).select(F.monotonically_increasing_id().alias("doc"), col)
    return segment(docs, dictionary, col, ("doc",)).groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("doc").alias("documents")
    )
