"""Ranked search of product names by an inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators import text
from shoplens.operators.relational import with_totals


def search_products(keywords: DataFrame, products: DataFrame, dictionary: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` products for each ``search_keyword``, by how often and how rarely used words of it their names hold.

    Keywords and names are cut into tokens by ``dictionary``. A product's score is the sum over the keyword's distinct tokens of
    their occurrences in its name times ``ln((N + 1) / (d + 1))``, for N names of which d hold the token, rounded to six
    decimals; ties go to the smaller id. Products without a common token don't match, keywords without a match give no row.

    Some tokens are in most names and most keywords, so neither side is joined row by row. Keywords with the same tokens are one
    query. Names that agree in all tokens that anyone searches for score alike and are one entry of the index, which only
    has to remember its ``best`` smallest ids.
    """
    asked = text.segment(keywords.select("search_keyword").distinct(), dictionary, "search_keyword", ("search_keyword",))
    asked = asked.groupBy("search_keyword").agg(F.array_sort(F.collect_set("token")).alias("query"))
    queries = asked.select("query").distinct().select("query", F.explode("query").alias("token"))

    named = products.where("product_name is not null").select("product_id", "product_name")
    held = text.segment(named, dictionary, "product_name", ("product_id",)).groupBy("product_id", "token").agg(F.count("*").alias("times"))
    held = held.join(queries.select("token").distinct(), "token", "left_semi")
    weights = with_totals(held.groupBy("token").agg(F.count("*").alias("names")), named.agg(F.count("*").alias("total")))
    weights = weights.select("token", F.ln((F.col("total") + 1) / (F.col("names") + 1)).alias("weight"))

    entries = held.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("token", "times"))).alias("entry"))
    by_id = Window.partitionBy("entry").orderBy("product_id")
    kept = entries.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= best)
    index = kept.groupBy("entry").agg(F.array_sort(F.collect_list("product_id")).alias("products"))

    postings = index.select("products", F.explode("entry").alias("held")).select("products", "held.*").join(weights, "token")
    matches = queries.join(postings, "token").groupBy("query", "products").agg(F.round(F.sum(F.col("times") * F.col("weight")), 6).alias("score"))
    # The best products are in the best entries, when those are ordered by their smallest ids.
    top = Window.partitionBy("query").orderBy(F.desc("score"), F.col("products")[0])
    entries = matches.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= best)
    ranked = entries.select("query", "score", F.explode("products").alias("product_id"))
    top = Window.partitionBy("query").orderBy(F.desc("score"), "product_id")
    ranked = ranked.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= best)
    return asked.join(ranked, "query").select("search_keyword", "rank", "product_id", "score")
