"""Whitening of embeddings: decorrelated components of equal variance, from an exact covariance.

Vectors are rounded to whole numbers, and their sums and cross-products are counted without any rounding, so the result
doesn't depend on how the rows are spread over tasks. A slice of vectors is stored by bits: one row of bits says for every
vector whether bit k of dimension i is set. The cross-product of two dimensions is then the number of vectors that have both
bits set, weighted by 2 to the power of the two bits' places and summed over all pairs of bits. Such a number takes one AND
and one popcount for 64 vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import limit_batches

#: Whole numbers that the unit of an entry is divided into, and what is added to them.
STEPS, OFFSET = 64, 1_000_000
#: Rounded entries beyond this are held at it.
MOST = 2**45
#: Vectors that are sliced at once.
SLICE = 16_384
#: Components with less than this share of the variance are rounding errors.
NOTHING = 1e-11


def _rounded(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The complete and finite vectors, by length: their places in the array, and their rounded entries."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        at = np.flatnonzero(sizes == size)
        entries = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        finite = np.isfinite(entries).all(axis=1)
        if finite.any():
            yield at[finite], np.clip(np.floor(entries[finite] * STEPS), -MOST, MOST).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products of each two columns of ``x``, an array of whole numbers, as Python integers."""
    low = x.min(axis=0)
    shifted = np.zeros((x.shape[1], -(-len(x) // 64) * 64), np.int64)
    shifted[:, : len(x)] = (x - low).T
    bits = range(int(shifted.max()).bit_length())
    planes = [np.packbits((shifted >> k & 1).astype(np.uint8), axis=1).view(np.uint64) for k in bits]
    products, sums = np.zeros((len(low), len(low)), object), np.zeros(len(low), object)
    for j in bits:
        sums += np.bitwise_count(planes[j]).sum(axis=1, dtype=np.int64).astype(object) * 2**j
        for k in range(j + 1):
            both = np.array([np.bitwise_count(row & planes[k]).sum(axis=1, dtype=np.int64) for row in planes[j]]).astype(object)
            products += (both if j == k else both + both.T) * 2 ** (j + k)
    low = low.astype(object)  # each entry is its shifted one and ``low``
    return products + np.outer(sums, low) + np.outer(low, sums) + np.outer(low, low) * len(x)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors have the entry sums ``sums``; ``weights`` has a column for each component, by falling variance."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Learn up to ``components`` whitened components from all rows of ``vectors``; None if no vector can be used.

    Vectors in ``embedding`` that are null, empty or hold null or non-finite entries are left out, and so are those that are
    not as long as most. Each repeated row counts. There are fewer components if the vectors vary in fewer directions.
    """
    limit_batches(vectors.sparkSession)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _rounded(batch.column(0)):
                # A last entry of 1 gives the sums, and the number of vectors, as products as well.
                x = np.pad(x, ((0, 0), (0, 1)), constant_values=1)
                for at in range(0, len(x), SLICE):
                    total[x.shape[1] - 1] = total.get(x.shape[1] - 1, 0) + cross_products(x[at : at + SLICE])
        for size, found in total.items():
            i, j = np.triu_indices(size + 1)
            values = pa.array([Decimal(v) for v in found[i, j]], pa.decimal128(38, 0))
            columns = [pa.array(c.astype(np.int32)) for c in (np.full(len(i), size), i, j)]
            yield pa.RecordBatch.from_arrays([*columns, values], names=["size", "i", "j", "product"])

    partial = vectors.select(F.col("embedding").cast("array<double>")).mapInArrow(products, "size int, i int, j int, product decimal(38,0)")
    found = partial.groupBy("size", "i", "j").agg(F.sum("product").alias("product")).collect()
    if not found:
        return None
    n, size = max((int(r.product), r.size) for r in found if r.i == r.size)
    total = np.zeros((size + 1, size + 1), object)
    for r in found:
        if r.size == size:
            total[r.i, r.j] = total[r.j, r.i] = int(r.product)
    sums = total[size, :size]
    covariance = ((total[:size, :size] * n - np.outer(sums, sums)) / n**2).astype(float)
    values, directions = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-values)[:components] if values[k] > NOTHING * np.trace(covariance)]
    weights = directions[:, order] / np.sqrt(values[order])
    error = np.abs(weights.T @ covariance @ weights - np.eye(len(order))).max(initial=0.0)
    return Whitening(n, sums.tolist(), weights, (values[order] / np.trace(covariance)).tolist(), float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened) of all vectors that ``fit`` would use.

    ``whitened`` lists the components. ``deviation`` is the exact squared distance of ``n`` times the rounded vector from
    the sum of all, null if a long can't hold it.
    """
    limit_batches(vectors.sparkSession)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.array(model.sums, object), model.n
        mean = sums // n
        rest = sums - mean * n
        for batch in batches:
            for at, x in _rounded(batch.column(1)):
                if x.shape[1] != len(sums):
                    continue
                x = x - mean.astype(np.int64)
                deviation = ((x.astype(object) * n - rest) ** 2).sum(axis=1)
                whitened = (x - (rest / n).astype(float)) @ model.weights
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column(0).take(pa.array(at)),
                        "deviation": pa.array([v if v < 2**63 else None for v in deviation], pa.int64()),
                        "whitened": pa.array(list(whitened), pa.list_(pa.float64())),
                    }
                )

    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(transform, "vec_id long, deviation long, whitened array<double>")
