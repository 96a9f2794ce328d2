"""Toxicity scores that see through disguised words.

Writers hide insults by digits and signs for letters, by dots or spaces between them and by repeated letters. Such a word
is taken as the noisy copy of a plain one. Each of its characters allows some readings, which form a lattice, and Viterbi
decoding finds the likeliest path under a character trigram model of the whole corpus. The restored words are scored by a
lexicon of words and word beginnings that labelled toxic texts use and clean ones don't.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import labelled_sample, logistic_curve
from shoplens.llm.storage import limit_batches

#: Letters that digits and signs may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
SEPARATORS = frozenset(" .-_*~'·")
#: Signs at the ends of words that are punctuation, and those that may be letters as well.
PUNCTUATION = "\"'.,;:?)[]{}<>#%&"
SIGNS = "".join(c for c in LOOKALIKES if not c.isalnum())
ENDS = PUNCTUATION + SIGNS
BORDERS = SEPARATORS.union(SIGNS)
#: Log-probabilities of the channel: a letter written as a look-alike, a separator put in, a letter doubled, another
#: repetition of a doubled letter, and a sign between words.
SWAPPED, SEPARATED, DOUBLED, REPEATED, PUNCTUATED = -2.0, -1.0, -4.0, -0.5, -2.0
#: Symbols of the character model: word border, a to z, and any other letter. Accents are dropped.
SYMBOLS = 28
RUNS = re.compile(r"(.)\1+")
SPACED = re.compile(r"(?<!\S)\S(?: \S){2,}(?!\S)")
LETTERS = re.compile(r"[^\W\d_]+")


def _symbol(char: str) -> int:
    base = unicodedata.normalize("NFD", char.lower())[:1]
    return ord(base) - 96 if "a" <= base <= "z" else 27 if char.isalpha() else 0


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (trigram, n) of a task's texts; a trigram is a number in base ``SYMBOLS``."""
    table = np.array([_symbol(chr(i)) if not 0xD800 <= i < 0xE000 else 0 for i in range(0x3000)])
    total = np.zeros(SYMBOLS**3, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            points = np.frombuffer((text.as_py() or "").encode("utf-32-le"), np.uint32)
            codes = table[np.minimum(points, len(table) - 1)]
            codes = np.concatenate([[0, 0], codes, [0]])
            total += np.bincount((codes[:-2] * SYMBOLS + codes[1:-1]) * SYMBOLS + codes[2:], minlength=len(total))
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at.astype("i4")), pa.array(total[at])], names=["trigram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a symbol after two others, from all texts. The table has the same size for any corpus."""
    counted = docs.select("text").mapInArrow(_count_trigrams, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    counts = np.zeros(SYMBOLS**3)
    for row in counted.collect():
        counts[row.trigram] = row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    pairs = counts.sum(axis=0)
    double = (pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)
    return np.log((counts + 5 * double) / (counts.sum(axis=2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray, borders: bool = False) -> str:
    """The likeliest plain reading of a disguised word. What can't be read as a letter separates words.

    With ``borders``, separators and signs may do so as well, as in several disguised words side by side.
    """
    # State: the last two symbols -> (log-probability, text so far as a linked list).
    states = {(0, 0): (0.0, None)}
    before, run = "", 0
    for char in word.lower():
        run = run + 1 if char == before else 1
        options = [(char, 0.0)] if char.isalpha() else [(c, SWAPPED) for c in LOOKALIKES.get(char, "")]
        if char.isalpha() and run > 1:
            options.append(("", DOUBLED if run == 2 else REPEATED))
        if char in SEPARATORS:
            options.append(("", SEPARATED))
        if borders and char in BORDERS:
            options.append((" ", 0.0 if char in SEPARATORS else PUNCTUATED))
        options = options or [(" ", 0.0)]
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, path) in states.items():
            for letter, cost in options:
                if letter:
                    c = _symbol(letter)
                    state, value, way = (b, c), score + cost + model.item(a, b, c), (letter, path)
                else:
                    state, value, way = (a, b), score + cost, path
                if state not in reached or reached[state][0] < value:
                    reached[state] = (value, way)
        states, before = reached, char
    path = max(((score + model.item(a, b, 0), way) for (a, b), (score, way) in states.items()), key=lambda x: x[0])[1]
    letters = []
    while path:
        letter, path = path
        letters.append(letter)
    return "".join(reversed(letters))


def _readings(word: str, model: np.ndarray) -> list[str]:
    """The plain words in a lower-case token, and its restored forms if something may be hidden.

    A sign at an end may be a letter or punctuation, so the token is read with and without the signs at either end. The
    first or last letter of a spaced word may be a word of its own, so it is also read without them.
    """
    found = LETTERS.findall(word)
    core = word.strip(PUNCTUATION)
    inner = core.strip(ENDS)
    if not inner:
        return found
    forms = {core, core.lstrip(ENDS), core.rstrip(ENDS), inner}
    if " " in core:
        forms |= {core[2:], core[:-2]}
    for form in forms:
        runs = [len(run[0]) for run in RUNS.finditer(form)]
        if runs:
            found += LETTERS.findall(RUNS.sub(r"\1", form))
        # A word whose only oddity is one doubled letter has no other readings than these.
        if len(form) < 3 or (form.isalpha() and runs in ([], [2])):
            continue
        found += restore(form, model).split()
        if not BORDERS.isdisjoint(form) and (not inner.isalpha() or len({c for c in form if not c.isalpha()}) > 1):
            found += restore(form, model, borders=True).split()
    return found


def _features(word: str) -> list[str]:
    return [word] + [f"{word[:n]}~" for n in (4, 5) if len(word) > n]


@dataclass(frozen=True)
class ToxicityModel:
    """The character model, the weight of each lexicon entry, and the logistic curve over a text's summed weights."""

    characters: np.ndarray
    lexicon: dict[str, float]
    slope: float
    intercept: float


class _Reader:
    """Sums the lexicon weights of texts, remembering words it has seen."""

    def __init__(self, characters: np.ndarray, lexicon: dict[str, float]):
        self.characters, self.lexicon, self.known = characters, lexicon, {}

    def weight(self, token: str) -> float:
        found = self.known.get(token)
        if found is None:
            if len(self.known) > 300_000:
                self.known.clear()
            features = [f for word in _readings(token, self.characters) for f in _features(word)]
            found = self.known[token] = max((self.lexicon.get(f, 0.0) for f in features), default=0.0)
        return found

    def total(self, text: str | None) -> float:
        text = (text or "").lower()
        return min(30.0, sum(map(self.weight, {*text.split(), *SPACED.findall(text)})))


def _lexicon(toxic: list[set[str]], clean: list[set[str]], times: int = 5) -> dict[str, float]:
    """Features that mark toxic texts, with their log-odds.

    They are picked one by one: the next is the one that most texts with fewer than ``times`` picked features have. Words
    that only come along with the insults of one much-copied text are thus left out.
    """
    in_clean = Counter(f for features in clean for f in features)
    holders: dict[str, list[int]] = defaultdict(list)
    for i, features in enumerate(toxic):
        for f in features:
            holders[f].append(i)

    def odds(f: str) -> float:
        return math.log((len(holders[f]) + 0.5) / (len(toxic) + 1)) - math.log((in_clean[f] + 0.5) / (len(clean) + 1))

    marked = {f: np.array(texts) for f, texts in holders.items() if len(texts) >= 3 and odds(f) > 2.5}
    need, picked = np.full(len(toxic), times), {}
    while marked:
        gain = {f: int((need[texts] > 0).sum()) for f, texts in marked.items()}
        best = max(gain, key=lambda f: (gain[f], odds(f), f))
        if gain[best] < 3:
            break
        need[marked.pop(best)] -= 1
        picked[best] = odds(best)
        marked = {f: texts for f, texts in marked.items() if gain[f] >= 3}
    return picked


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3000, max_chars: int = 8000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id and a 0/1 column) and ``docs`` (doc_id, text).

    The character model covers all texts; the lexicon and the curve come from a sample of up to ``per_class`` labelled
    texts of either class, none longer than ``max_chars``. Without two texts of each class every score is 0.5.
    """
    limit_batches(docs.sparkSession)
    characters = character_model(docs)
    sample = labelled_sample(docs, labels, label, per_class, max_chars)
    clean, toxic = (sample.text[sample.label == value].tolist() for value in (0, 1))
    if min(len(clean), len(toxic)) < 2:
        return ToxicityModel(characters, {}, 0.0, 0.0)

    def features(text: str) -> set[str]:
        tokens = {*text.lower().split(), *SPACED.findall(text.lower())}
        return {f for token in tokens for word in _readings(token, characters) for f in _features(word)}

    found = [[features(text) for text in texts] for texts in (clean, toxic)]
    # The curve needs texts that a lexicon has not seen, so each half of the sample is scored by the other half's.
    held = []
    for half in (0, 1):
        reader = _Reader(characters, _lexicon(found[1][half::2], found[0][half::2]))
        held += [(reader.total(t), value) for value, texts in enumerate((clean, toxic)) for t in texts[1 - half :: 2]]
    return ToxicityModel(characters, _lexicon(found[1], found[0]), *logistic_curve(*np.array(held, dtype=float).T))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that a text is toxic. Null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = _Reader(model.characters, model.lexicon)
        for texts in batches:
            x = np.array([reader.total(t) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * x + model.intercept, -30, 30))))

    return score(text)
