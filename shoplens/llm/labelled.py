"""What classifiers share: a bounded sample of labelled texts, and a curve that turns a measure into a probability."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def logistic_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of the logistic regression of ``y`` on ``x``, by Newton steps."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (y - p) - ridge * weights
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> pd.DataFrame:
    """Up to ``per_class`` texts of each class 0 and 1, drawn by a hash of ``doc_id``, as columns text and label.

    The ids are drawn first, so that only the texts of the sample travel. Texts over ``max_chars`` characters and rows
    with a null id, label or text are passed over, which bounds the sample at ``2 * per_class * max_chars`` characters.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null")
    drawn = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    texts = docs.select("doc_id", "text").where(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    return rows.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
