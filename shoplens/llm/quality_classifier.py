"""A text-quality classifier built from data compression.

Two Zstandard dictionaries are trained, one on good and one on bad text. A text is cut into blocks, and each block is
compressed with either dictionary: the one made from its own kind of text saves more bytes. The difference of the two
sizes, relative to the larger, is turned into a probability by a logistic curve fitted on labelled texts that the
dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import labelled_sample, logistic_curve
from shoplens.llm.storage import limit_batches

#: Bytes compressed at a time; small blocks keep the dictionary in play all through a long text.
BLOCK = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over the relative size difference."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


class _Sizes:
    """Compresses texts with both dictionaries."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad) if good and bad else ():
            dictionary = zstandard.ZstdCompressionDict(content)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def difference(self, text: str | None) -> float:
        """How much smaller the text gets with the good dictionary, between -1 and 1; 0 for empty and null texts."""
        data = (text or "").encode("utf-8", "replace") if self.compressors else b""
        if not data:
            return 0.0
        good, bad = (
            sum(len(c.compress(data[i : i + BLOCK])) for i in range(0, len(data), BLOCK)) for c in self.compressors
        )
        return (bad - good) / max(good, bad)


def _dictionary(texts: list[str], size: int) -> bytes:
    blocks = [data[i : i + BLOCK] for data in (t.encode("utf-8", "replace") for t in texts) for i in range(0, len(data), BLOCK)]
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to pick phrases from: use the text itself
        return b"".join(blocks)[-size:]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    per_class: int = 3000,
    max_chars: int = 8000,
    dictionary_bytes: int = 110_000,
) -> QualityModel:
    """Learn from ``labels`` (doc_id and a 0/1 column) and the texts of ``docs`` (doc_id, text).

    One half of the sample makes the dictionaries, the other fits the curve. Without two texts of each class nothing can be
    told apart, and the model gives every text 0.5.
    """
    limit_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, per_class, max_chars)
    by_class = [sample.text[sample.label == value].tolist() for value in (0, 1)]
    if min(map(len, by_class)) < 2:
        return QualityModel(b"", b"", 0.0, 0.0)
    bad, good = (_dictionary(texts[::2], dictionary_bytes) for texts in by_class)
    sizes = _Sizes(good, bad)
    held = [(sizes.difference(text), value) for value, texts in enumerate(by_class) for text in texts[1::2]]
    x, y = np.array(held, dtype=float).T
    # The sample has as many of either class as it can get, so the curve takes both to be equally likely.
    slope, intercept = logistic_curve(x, y)
    return QualityModel(good, bad, slope, intercept)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability between 0 and 1 that a text is good. Null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sizes = _Sizes(model.good, model.bad)
        for texts in batches:
            x = np.array([sizes.difference(t) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    return score(text)
