"""Periodic runs, token counts and whitening, each against a plain version. All rows are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import periodic_runs, token_counts, whitening
from shoplens.llm.queries import describe_runs

Run = tuple[int, int, int]


def plain_runs(words: list) -> list[Run]:
    """(start, length, period) of all runs, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            equal = i + period < len(words) and words[i] == words[i + period]
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng: random.Random, n: int) -> list[str]:
    words: list[str] = []
    while len(words) < n:
        part = [str(rng.randint(0, rng.choice([1, 3, 40]))) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 20))[: rng.randint(1, 120)]
    return words


def test_runs_equal_those_of_a_plain_search(spark):
    rng = random.Random(5)
    texts = [" ".join(repetitive_words(rng, n)) for n in [1, 20, 24, 60, 150, 300] * 12]
    texts += [None, "", " \t\n", "a", "la " * 24, "la " * 23, "é x " * 5000, texts[5], texts[5], "a b\n" * 8 + "a b c"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()  # bytes are split at ASCII white space only
        runs = plain_runs(words) if len(words) < 4000 else [(0, 5000, 1)]
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs, i
        assert rows[i].n_words == len(words)
        assert rows[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in repeated).decode()


def test_most_repetitive_run_wins_and_ties_go_to_the_first(spark):
    text = " ".join(["a b"] * 12 + ["x"] + ["c d"] * 12 + ["y"] + ["e f g"] * 9)
    (row,) = describe_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 24, 2, 12_000)
    (row,) = describe_runs(spark.createDataFrame([(None, None)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (0, None, None, None, None)
    assert row.runs_sha256 == row.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_common_extensions_of_all_pairs():
    text = np.array([int(x) for x in "0101101011010110101101011010101010101010101010000000000000000000012"])
    common = periodic_runs.CommonExtensions(text)
    i, j = np.triu_indices(len(text) + 1, 1)
    expected = [next((k for k in range(len(text) - b) if text[a + k] != text[b + k]), len(text) - b) for a, b in zip(i, j)]
    assert common(i, j).tolist() == expected


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_librarys(spark, tokenizer_file):
    texts = [None, "", " ", "It's 12 o'clock,\n\n  isn't it?  ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|>", "<|endoftext", "é😀 ü ñandú"]
    texts += [" " * 300_000 + "x", "x" * 50_000, "中文字" * 9_000, "\r\n\t  a", "a\U00031350b1Ᲊ \U0001e5f1", "the the", "the the"]
    texts += ["one two  three\n" * 150_000]  # longer than what is split at once
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    counted = {r.doc_id: r.n_tokens for r in token_counts.add_token_counts(docs, tokenizer_file).collect()}
    encoded = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert counted == {i: len(e.ids) for i, e in enumerate(encoded)}


def test_whole_tokens_are_single_tokens(tokenizer_file):
    whole = token_counts.whole_tokens(tokenizer_file)
    assert {" the", "the", "'s", "\n"} <= whole and "�" not in whole - {"�"}
    assert " theth" not in whole and len(whole) > 45_000


def test_cross_products_are_exact():
    rng = np.random.default_rng(3)
    for n, high in [(1, 5), (63, 2), (64, 1000), (1000, 2**40)]:
        x = rng.integers(-high, high, (n, 5))
        exact = x.astype(object)
        assert (whitening.cross_products(x) == exact.T @ exact).all()


def test_whitened_embeddings_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6))).round(3)
    x[:, 5] = x[:, 0]  # one direction less
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1, x[1].tolist())]
    odd = [(2000, None), (2001, []), (2002, [None] * 6), (2003, [float("nan")] * 6), (2004, [float("inf")] + [0.0] * 5), (2005, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    model = whitening.fit(vectors, components=32)
    out = whitening.whiten(vectors, model).collect()
    whole = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    assert model.n == len(rows) == len(out) and model.sums == whole.sum(axis=0).tolist()
    expected = ((whole * len(rows) - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert sorted((r.vec_id, r.deviation) for r in out) == sorted(zip([i for i, _ in rows], expected, strict=True))
    whitened = np.array([r.whitened for r in out])
    assert whitened.shape[1] == 5 and model.explained == sorted(model.explained, reverse=True)
    assert abs(whitened.mean(axis=0)).max() < 1e-9 and abs(np.cov(whitened.T, bias=True) - np.eye(5)).max() < 1e-9
    assert model.identity_error < 1e-9 and abs(sum(model.explained) - 1) < 1e-9


def test_nothing_to_whiten_or_count(spark, tokenizer_file):
    vectors = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit(vectors) is None
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<float>")
    assert [r.whitened for r in whitening.whiten(same, whitening.fit(same)).collect()] == [[]] * 3
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.add_token_counts(docs, tokenizer_file).count() == 0
    assert describe_runs(docs.where(F.lit(True))).count() == 0
