"""Product recommendations learned from what users clicked and bought."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.params import whole_numbers
from shoplens.runtime import ensure_checkpoint_dir, work_dir

#: How much a purchase tells about a user's taste, compared with a click.
PURCHASE = 5.0
#: Users and products per task when their tastes are packed into blocks, and products scored in one step.
USERS, PRODUCTS, STEP = 20_000, 250_000, 128


def interactions(actions: DataFrame) -> DataFrame:
    """(user_id, product_id, clicks, purchases) of every user and product that meet in the log; copies count once."""
    made = actions.where("user_id is not null").select("action_id", "user_id", "click_product_id", "pay_product_ids")
    made = made.where("click_product_id is not null or pay_product_ids is not null").distinct()
    clicked = made.where("click_product_id is not null").select("user_id", F.col("click_product_id").alias("product_id"), F.lit(0).alias("paid"))
    bought = made.select("user_id", F.explode(whole_numbers(F.col("pay_product_ids"))).alias("product_id"), F.lit(1).alias("paid"))
    return clicked.unionByName(bought).groupBy("user_id", "product_id").agg(
        F.count_if(F.col("paid") == 0).alias("clicks"), F.sum("paid").alias("purchases")
    )


def _numbered(ids: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct ids, numbered from 0 without gaps: the factorisation takes 32-bit ids only.

    Ids are sorted by ranges and numbered within them; only the ranges' sizes are added up in one place.
    """
    session = ids.sparkSession
    path = work_dir(session, "numbered")
    ranged = ids.select(column).distinct().repartitionByRange(column).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    stored = session.read.schema(ranged.schema).parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("_range").agg(F.count("*").alias("n")).select("_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(column)) - 1
    return stored.withColumn("_place", place).join(F.broadcast(sizes), "_range").select(
        column, (F.col("_first") + F.col("_place")).cast("int").alias(out)
    )


def _user_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each batch of users: their ids and tastes, and the products bought with their buyers' places in the batch."""
    for users in batches:
        buyers = np.repeat(np.arange(len(users)), users.bought.str.len())
        ids = [np.asarray(x, "<i4").tobytes() for x in (users.id, buyers, np.concatenate(users.bought.to_list()))]
        tastes = np.stack(users.features.to_list()).astype("<f4").tobytes()
        yield pd.DataFrame({"users": [ids[0]], "tastes": [tastes], "buyers": [ids[1]], "bought": [ids[2]]})


def _product_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each batch of products: their ids and features."""
    for products in batches:
        packed = [products.id.to_numpy("<i4").tobytes(), np.stack(products.features.to_list()).astype("<f4").tobytes()]
        yield pd.DataFrame([packed], columns=["products", "features"])


def _scores(tastes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The score of each pair of rows, added up in a fixed order: it doesn't depend on what else is in a block."""
    total = np.zeros(len(tastes), dtype=np.float32)
    for taste, feature in zip(tastes.T, features.T, strict=True):
        total += taste * feature
    return total


class _Favourites:
    """The best products found so far for a block of users, leaving out what they bought."""

    def __init__(self, block: tuple, best: int):
        self.users, self.buyers, self.bought = (np.frombuffer(x, "<i4") for x in (block.users, block.buyers, block.bought))
        self.tastes = np.frombuffer(block.tastes, "<f4").reshape(len(self.users), -1)
        self.lengths = np.linalg.norm(self.tastes, axis=1) * 1.0001  # more than rounding can add to a score
        self.scores = np.full((len(self.users), best), -np.inf, dtype=np.float32)
        self.products = np.zeros((len(self.users), best), dtype=np.int32)

    def add(self, products: np.ndarray, features: np.ndarray) -> None:
        """Compare with more products, given by falling length of their features.

        A score is at most the product of both lengths, so users whose worst favourite is above that need no more scores.
        """
        by_id = np.argsort(products)
        columns = by_id[np.searchsorted(products, self.bought, sorter=by_id).clip(max=len(products) - 1)]
        here = np.flatnonzero(products[columns] == self.bought)
        here = here[np.argsort(columns[here])]
        buyers, columns = self.buyers[here], columns[here]
        lengths, place = np.linalg.norm(features, axis=1), np.zeros(len(self.users), dtype=np.int64)
        for first in range(0, len(products), STEP):
            worst = self.scores.min(axis=1)
            rows = np.flatnonzero(self.lengths * lengths[first] > worst)
            if not len(rows):
                return
            scores = self.tastes[rows] @ features[first : first + STEP].T
            place[:] = -1
            place[rows] = np.arange(len(rows))
            a, b = np.searchsorted(columns, [first, first + STEP])
            own = place[buyers[a:b]]
            scores[own[own >= 0], columns[a:b][own >= 0] - first] = -np.inf
            row, column = np.divmod(np.flatnonzero(scores > worst[rows, None]), scores.shape[1])
            if len(row):
                self._keep(rows[row], products[first + column], _scores(self.tastes[rows[row]], features[first + column]))

    def _keep(self, rows: np.ndarray, products: np.ndarray, scores: np.ndarray) -> None:
        """Put products, sorted by user, in the place of worse ones."""
        changed, begin, counts = np.unique(rows, return_index=True, return_counts=True)
        at = np.repeat(np.arange(len(changed)), counts), np.arange(len(rows)) - np.repeat(begin, counts)
        best = self.scores.shape[1]
        shape = len(changed), best + counts.max()
        both = np.full(shape, -np.inf, dtype=np.float32), np.zeros(shape, dtype=np.int32)
        for table, old, new in zip(both, (self.scores, self.products), (scores, products), strict=True):
            table[:, :best] = old[changed]
            table[at[0], best + at[1]] = new
        top = np.argpartition(-both[0], best - 1, axis=1)[:, :best]
        self.scores[changed], self.products[changed] = (np.take_along_axis(table, top, axis=1) for table in both)

    def rows(self) -> pd.DataFrame:
        user, place = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame({"user": self.users[user], "item": self.products[user, place], "rating": self.scores[user, place]})


def _favourites(model: ALSModel, bought: DataFrame, best: int) -> DataFrame:
    """(user, item, rating) with at least the ``best`` products for every user among those the user hasn't bought.

    Blocks of users meet blocks of products. Every task gets products by falling length of their features, so that it can
    stop early for most users; the result is the same as if every user was compared with every product.
    """
    session = bought.sparkSession
    # A pair of blocks has a megabyte or two.
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    own = bought.groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("bought"))
    users = model.userFactors.join(own, "id", "left").withColumn("bought", F.coalesce("bought", F.array().cast("array<int>")))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    products = model.itemFactors.repartition(model.itemFactors.count() // PRODUCTS + 1, "id").sortWithinPartitions(length.desc(), "id")
    users = users.repartition(model.userFactors.count() // USERS + 1, "id")

    def stored(blocks: DataFrame) -> DataFrame:
        path = work_dir(session, "blocks")
        blocks.write.parquet(path)
        return session.read.schema(blocks.schema).parquet(path)

    user_blocks = stored(users.mapInPandas(_user_blocks, "users binary, tastes binary, buyers binary, bought binary"))
    product_blocks = stored(products.mapInPandas(_product_blocks, "products binary, features binary"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, found = None, None
        for batch in batches:
            for pair in batch.itertuples():
                if pair.users != block:
                    if found is not None:
                        yield found.rows()
                    block, found = pair.users, _Favourites(pair, best)
                products = np.frombuffer(pair.products, "<i4")
                found.add(products, np.frombuffer(pair.features, "<f4").reshape(len(products), -1))
        if found is not None:
            yield found.rows()

    # The hint keeps the pairs of a block of users together.
    pairs = user_blocks.hint("shuffle_replicate_nl").crossJoin(product_blocks)
    return pairs.mapInPandas(search, "user int, item int, rating float")


def recommend(seen: DataFrame, best: int = 10, rank: int = 16, seed: int = 17) -> DataFrame:
    """(user_id, rank, product_id, score): the ``best`` products for every user that the user hasn't bought.

    Tastes are learned by factorising the ``interactions`` table: clicks and purchases say how sure it is that a user
    likes a product.
    """
    ensure_checkpoint_dir(seen.sparkSession)
    users, products = _numbered(seen, "user_id", "user"), _numbered(seen, "product_id", "item")
    weight = (F.col("clicks") + PURCHASE * F.col("purchases")).cast("float").alias("weight")
    path = work_dir(seen.sparkSession, "interactions")
    seen.join(users, "user_id").join(products, "product_id").select("user", "item", "purchases", weight).write.parquet(path)
    weighed = seen.sparkSession.read.parquet(path)
    if weighed.isEmpty():
        return seen.sparkSession.createDataFrame([], "user_id bigint, rank int, product_id bigint, score double")
    als = ALS(
        userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, alpha=4.0, regParam=0.1, maxIter=8, seed=seed
    )
    model: ALSModel = als.fit(weighed)

    each = _favourites(model, weighed.where("purchases > 0").select("user", "item"), best)
    order = Window.partitionBy("user").orderBy(F.desc("rating"), "item")
    top = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(users, "user").join(products, "item").select("user_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))
