"""Stretches of words that repeat with a period, such as a line pasted three times over or a crawler's endless menu.

A run is a stretch of consecutive words in which words one period apart are equal, at least three periods and ``SHORTEST``
words long, that neither neighbouring word extends. Its period is the smallest one that it has.

* Words one period p apart are equal along two periods of a run or more, so two neighbouring multiples of p lie there. For
  every p, the words at the multiples of p, a harmonic grid of n + n/2 + n/3 ... places, show where a run may be. A few more
  comparisons leave hardly any place without one.
* Each place that is left is extended both ways as far as the words p apart stay equal. The length of such a common
  extension of two places takes constant time: ``CommonExtensions`` sorts only the suffixes at the places of a difference
  cover, any two places are a few words before a pair of those, and from there on a range minimum over the sorted suffixes
  has the answer.

The documents of a batch are searched as one array of numbers in which no two documents share a number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import limit_batches

SHORTEST = 24
#: Every number below ``MODULUS`` is the difference of two places of the cover, modulo ``MODULUS``.
MODULUS, COVER = 13, np.array([0, 1, 3, 9])
#: Places on the grid that are extended at once; bounds the memory for very repetitive texts.
AT_ONCE = 1_000_000

RUNS = "array<struct<start:long,length:long,period:long>>"


class CommonExtensions:
    """For pairs of places in a text, an array of whole numbers from 0, how many words from there on are equal."""

    def __init__(self, text: np.ndarray):
        # Behind the text follow numbers that occur only once, so that nothing extends beyond its end.
        self.text = np.concatenate([text, -1 - np.arange(3 * MODULUS)])
        cycles = len(text) // MODULUS + 2
        places = (np.arange(cycles)[:, None] * MODULUS + COVER).ravel()
        #: For a place modulo MODULUS, its number among the places of the cover.
        self.slot = np.zeros(MODULUS, np.int64)
        self.slot[COVER] = np.arange(len(COVER))
        #: For the distance of two places modulo MODULUS, the place of the cover at which the first one can stand.
        self.meet = np.zeros(MODULUS, np.int64)
        self.meet[(COVER[None, :] - COVER[:, None]) % MODULUS] = COVER[:, None]

        # Suffixes are ranked by their first MODULUS words, then by twice as many each time: the second half of such a
        # stretch is the first half of the one at a later place of the cover.
        self.rank = np.zeros(len(places), np.int64)
        tied = np.arange(len(places))
        for k in range(MODULUS):
            tied = self._refine(tied, self.text[places[tied] + k])
        ranks = [self.rank.copy()]
        while len(tied):
            tied = self._refine(tied, ranks[-1][tied + len(COVER) * 2 ** (len(ranks) - 1)])
            ranks.append(self.rank.copy())

        # Common words of neighbours in the sorted order, then minima over 2, 4, 8 ... neighbours.
        order = np.empty_like(self.rank)
        order[self.rank] = np.arange(len(order))
        a, b, common = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
        for k in reversed(range(len(ranks))):
            same = (ranks[k][a] == ranks[k][b]) * 2**k
            a, b, common = a + same * len(COVER), b + same * len(COVER), common + same * MODULUS
        common += self._compare(places[a], places[b], MODULUS)
        self.least = [common]
        while 2 ** len(self.least) <= len(common):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _refine(self, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Rank the ``tied`` suffixes, those that share their rank with others, also by ``key``; returns those still tied.

        A rank is the number of suffixes with a smaller one.
        """
        order = np.lexsort((key, self.rank[tied]))
        tied, key, rank = tied[order], key[order], self.rank[tied[order]]
        first = np.ones(len(tied) + 1, bool)
        first[1:-1] = rank[1:] != rank[:-1]
        fresh = first.copy()
        fresh[1:-1] |= key[1:] != key[:-1]
        at = np.arange(len(tied))
        self.rank[tied] = rank + np.maximum.accumulate(at * fresh[:-1]) - np.maximum.accumulate(at * first[:-1])
        return tied[~(fresh[:-1] & fresh[1:])]

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
        """How many words from ``i`` and ``j`` on are equal, up to ``most``, which is at most MODULUS."""
        common, same = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for k in range(MODULUS):
            same &= (k < most) & (self.text[i + k] == self.text[j + k])
            common += same
        return common

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and ``j`` on, for arrays of different places up to the text's length."""
        ahead = (self.meet[(j - i) % MODULUS] - i) % MODULUS
        common = self._compare(i, j, ahead)
        met = np.flatnonzero(common == ahead)
        a, b = ((x[met] + ahead[met]) for x in (i, j))
        a, b = (self.rank[x // MODULUS * len(COVER) + self.slot[x % MODULUS]] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            of = level == k
            least = self.least[k]
            common[met[of]] += np.minimum(least[low[of]], least[high[of] - 2**k])
        return common


def likely_places(text: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each period, the places on its grid at which a run may lie; of every run at least one. ``longest``: the length of
    the longest document."""
    for period in range(1, longest // 3 + 1):
        grid = text[::period]
        same = grid[1:] == grid[:-1]
        at = np.flatnonzero(same[1:] & same[:-1]) * period
        for ahead in (period // 2, period // 4, 3 * period // 4):
            if not len(at):
                break
            at = at[text[at + ahead] == text[at + ahead + period]]
        if len(at):
            yield period, at


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a text, as rows (start, length, period) in order of their start, then period."""
    forward, backward = CommonExtensions(text), CommonExtensions(text[::-1])
    found, held, places = np.zeros((0, 3), np.int64), [], 0

    def extended() -> np.ndarray:
        period = np.concatenate([np.full(len(at), p) for p, at in held])
        at = np.concatenate([at for _, at in held])
        before = backward(len(text) - at - period, len(text) - at)
        length = before + forward(at, at + period) + period
        runs = np.stack([at - before, length, period], axis=1)[length >= np.maximum(SHORTEST, 3 * period)]
        # A run turns up at several places, and again for multiples of its period.
        runs = np.concatenate([found, runs])
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
        return runs[np.concatenate([[True], ~again])[: len(runs)]]

    for period, at in likely_places(text, longest):
        held.append((period, at))
        places += len(at)
        if places > AT_ONCE:
            found, held, places = extended(), [], 0
    if held:
        found = extended()
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_of_documents(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many documents of ``sizes`` words that follow one another in ``text``: (document, runs) with a run's start
    counted from the first document's first word. Only documents in which a run may lie are searched in full."""
    if not len(text):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    document = np.repeat(np.arange(len(sizes)), sizes)
    text = text + document * (int(text.max()) + 1)
    likely = np.zeros(len(sizes), bool)
    for _, at in likely_places(text, int(sizes.max())):
        likely[document[at]] = True
    if not likely.any():
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    place = np.flatnonzero(likely[document])
    runs = find_runs(text[place], int(sizes[likely].max()))
    runs[:, 0] = place[runs[:, 0]]
    return document[runs[:, 0]], runs


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the columns of ``collapse_runs`` to batches whose last column is the text to search."""
    for batch in batches:
        words = pc.ascii_split_whitespace(pc.fill_null(batch.column(batch.num_columns - 1), ""))
        flat = words.flatten()
        real = pc.greater(pc.binary_length(flat), 0)
        document = pc.list_parent_indices(words).filter(real).to_numpy(zero_copy_only=False)
        flat = flat.filter(real)
        sizes = np.bincount(document, minlength=len(batch))
        first = np.concatenate([[0], np.cumsum(sizes)])
        ids = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        of, runs = runs_of_documents(ids, sizes)

        # A word is dropped where more runs have passed their first period than have ended.
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        keep = np.cumsum(change)[: len(flat)] == 0
        left = np.concatenate([[0], np.cumsum(np.bincount(document[keep], minlength=len(batch)))])
        kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(keep))), " ")

        listed = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(batch)))])
        columns = [pa.array(x, pa.int64()) for x in (runs[:, 0] - first[of], runs[:, 1], runs[:, 2])]
        structs = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
        arrays = [*batch.columns[:-1], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(listed, pa.int32()), structs), kept]
        yield pa.RecordBatch.from_arrays(arrays, names=[*batch.schema.names[:-1], "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` without its ``text``, but with

    * ``n_words``: the number of words, which are separated by ASCII white space;
    * ``runs``: all runs as (start, length, period), counted in words from 0, in order of their start, then period;
    * ``collapsed``: the words, joined by single spaces, without those that repeat what a run's first period says.

    A null or empty text has no words and no runs, and its ``collapsed`` is empty. Rows are handled one by one, so
    repeated rows give repeated results. Columns of ``docs`` named like the new ones are replaced.
    """
    limit_batches(docs.sparkSession)
    rest = docs.drop("text", "n_words", "runs", "collapsed")
    schema = T.StructType([*rest.schema, *T.StructType.fromDDL(f"n_words long, runs {RUNS}, collapsed string")])
    return docs.select(*rest.columns, F.col("text")).mapInArrow(_described, schema)
