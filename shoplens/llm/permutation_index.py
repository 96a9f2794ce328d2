"""Approximate nearest neighbours by inner product, with a permutation index.

Some vectors of the collection serve as pivots. Every vector is represented by the order in which it sees its nearest
pivots, and is posted under each of them with the pivot's rank. Vectors that see the same pivots in a similar order are
near each other, so a query adds up its agreement with the posted ranks (which orders vectors by Spearman's footrule
distance), and the best part of every block of vectors is ranked again by exact inner products.

Equal vectors are indexed once, with the smallest ids that have them. Queries meet the index block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

PIVOTS, SEEN = 128, 64
#: Number of vectors from which the pivots are chosen.
SAMPLE = 2000
#: Part of each block whose exact inner products are computed.
RERANKED = 0.2
BLOCK_VECTORS, BLOCK_QUERIES = 25_000, 500


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots, and the vectors in ``n_blocks`` packed blocks. ``copies`` is how many ids an equal vector keeps."""

    pivots: np.ndarray
    blocks: DataFrame
    n_blocks: int
    copies: int


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: not null, empty or zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its nearest pivots, nearest first. Only directions count."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :SEEN]


def _spread_pivots(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` directions of the sample. Those within 60 degrees of an earlier one come last.

    A dense group of vectors would otherwise hold many pivots, which all vectors outside it see in the same order.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    apart, close = [], []
    for i, vector in enumerate(sample):
        (close if apart and (sample[apart] @ vector).max() > 0.5 else apart).append(i)
    return sample[(apart + close)[:PIVOTS]]


def _whole_partition(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [batch for batch in batches if len(batch)]
    return pd.concat(parts, ignore_index=True) if parts else None


def build_index(vectors: DataFrame, copies: int) -> PermutationIndex | None:
    """Index the rows (vec_id, embedding) whose vector is usable; None if there are none.

    ``copies`` is the number of ids kept for equal vectors, the smallest ones: one more than the neighbours asked for
    loses nothing. The pivots come from ``SAMPLE``
    different vectors, drawn by a hash of their ids; vectors of another length than theirs take no part. Null ids
    are passed over.
    """
    good = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    nth = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = good.withColumn("nth", nth).where(F.col("nth") <= copies)
    distinct = stored(first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    drawn = [r.embedding for r in distinct.orderBy(F.xxhash64(F.col("ids")[0]), "ids").limit(SAMPLE).collect()]
    if not drawn:
        return None
    pivots = _spread_pivots(np.array([x for x in drawn if len(x) == len(drawn[0])]))
    distinct = distinct.where(F.size("embedding") == pivots.shape[1])
    n_blocks = -(-distinct.count() // BLOCK_VECTORS)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _whole_partition(batches)
        if rows is None:
            return
        block = np.stack(rows.embedding)
        orders = _orders(block, pivots)
        # A pivot's file: the rank at which each vector sees it, or SEEN if other pivots are nearer.
        ranks = np.full((len(pivots), len(block)), SEEN, dtype=np.uint8)
        ranks[orders, np.arange(len(block))[:, None]] = np.arange(orders.shape[1])
        row = {
            "block": TaskContext.get().partitionId(),
            "vectors": block.tobytes(),
            "ids": np.concatenate(rows.ids.to_numpy()).astype("i8").tobytes(),
            "id_counts": rows.ids.str.len().to_numpy().astype("i4").tobytes(),
            "ranks": ranks.tobytes(),
        }
        yield pd.DataFrame([row])

    schema = "block int, vectors binary, ids binary, id_counts binary, ranks binary"
    return PermutationIndex(pivots, stored(distinct.repartition(n_blocks).mapInPandas(pack, schema)), n_blocks, copies)


def _search_block(block: pd.Series, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and the best vectors of the block (positions and exact inner products)."""
    vectors = np.frombuffer(block.vectors).reshape(-1, pivots.shape[1])
    ranks = np.frombuffer(block.ranks, np.uint8).reshape(len(pivots), -1)
    wanted = min(len(vectors), max(20 * k, int(RERANKED * len(vectors))))
    for number, (query, order) in enumerate(zip(queries, _orders(queries, pivots), strict=True)):
        own = np.arange(len(order), dtype=np.uint8)[:, None]
        # The less two vectors agree on a pivot, the larger the later of its two ranks; the sum orders as the footrule does.
        distance = np.maximum(ranks[order], own).sum(axis=0, dtype=np.uint16)
        near = np.argpartition(distance, wanted - 1)[:wanted]
        scores = vectors[near] @ query
        if len(near) > k:
            # Rounding in the matrix product may differ between equal rows; leave it a margin and sum again row by row.
            least = np.partition(scores, len(scores) - k)[-k]
            near = near[scores >= least - 1e-9 * (1 + abs(least))]
        yield number, near, (vectors[near] * query).sum(axis=1)


def search(index: PermutationIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product with each query, but for the query's own id.

    ``queries`` has query_id and embedding; unusable vectors find nothing. Returns (query_id, rank from 1, vec_id, score),
    ties by vec_id. With fewer than ``k`` candidates all are returned.
    """
    if index.copies <= k:
        raise ValueError(f"the index keeps {index.copies} ids of equal vectors; {k} neighbours need {k + 1}")
    good = queries.select(F.col("query_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        usable(F.col("embedding")) & (F.size("embedding") == index.pivots.shape[1]) & F.col("query_id").isNotNull()
    )
    chunks, pivots = max(1, -(-good.count() // BLOCK_QUERIES)), index.pivots

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _whole_partition(batches)
        if rows is not None:
            ids, vectors = rows.query_id.to_numpy("i8").tobytes(), np.stack(rows.embedding).tobytes()
            yield pd.DataFrame([{"query_ids": ids, "queries": vectors}])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, pair in batch.iterrows():
                query_ids = np.frombuffer(pair.query_ids, "i8")
                queries = np.frombuffer(pair.queries).reshape(len(query_ids), -1)
                ids, counts = np.frombuffer(pair.ids, "i8"), np.frombuffer(pair.id_counts, "i4")
                begins = np.cumsum(counts) - counts
                found = []
                for number, near, scores in _search_block(pair, queries, pivots, k + 1):
                    place = np.repeat(begins[near] - np.cumsum(counts[near]) + counts[near], counts[near])
                    vec_ids, scores = ids[place + np.arange(len(place))], np.repeat(scores, counts[near])
                    other = vec_ids != query_ids[number]
                    vec_ids, scores = vec_ids[other], scores[other]
                    best = np.lexsort((vec_ids, -scores))[:k]
                    found.append(pd.DataFrame({"query_id": query_ids[number], "vec_id": vec_ids[best], "score": scores[best]}))
                yield pd.concat(found, ignore_index=True)

    packed = good.repartition(chunks).mapInPandas(pack, "query_ids binary, queries binary")
    pairs = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(index.n_blocks - 1)))).join(index.blocks, "block")
    found = pairs.repartition(chunks * index.n_blocks).mapInPandas(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
