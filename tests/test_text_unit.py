"""Text operators on small corpora, checked against direct Python computations."""

from __future__ import annotations

import math
from collections import Counter

from shoplens.operators import text


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


SENTENCES = [
    (0, "Fresh pears sell before noon"),
    (0, "Fresh parcels came late but whole"),
    (1, "Every trader counts boxes twice"),
]


def corpus(spark, rows=SENTENCES):
    return spark.createDataFrame(rows, "label int, sentence string")


def test_word_count_splits_commas_and_spaces(spark):
    lines = spark.createDataFrame([("a,b c",), ("a,,b\tx ",), ("",), ("a,b c",)], "value string")
    counts = {r.word: r.word_count for r in text.word_count(lines).collect()}
    assert counts == {"a": 3, "b": 2, "c": 2, "b\tx": 1}


def test_read_delimited_keeps_trailing_fields(spark):
    lines = spark.createDataFrame([("1,n,t,intro",), ("2,n,t,",), ("3,n",), ("",), ("4,n,t,i,extra",)], "value string")
    rows, quarantine = text.read_delimited(lines, ["id", "name", "type", "introduce"])
    assert sorted(tuple(r) for r in rows.collect()) == [("1", "n", "t", "intro"), ("2", "n", "t", ""), ("4", "n", "t", "i")]
    assert sorted(r.line for r in quarantine.collect()) == ["", "3,n"]


def test_idf_and_tf_idf(spark):
    docs = text.documents(corpus(spark))
    idf = {r.term: (r.doc_freq, r.idf) for r in text.document_frequencies(docs).collect()}
    assert idf["fresh"] == (2, math.log(4 / 3))
    assert all(abs(v - math.log(2)) < 1e-12 for t, (_, v) in idf.items() if t != "fresh")
    rows = text.tf_idf(docs).collect()
    assert len(rows) == sum(len(set(s.lower().split())) for _, s in SENTENCES)


def test_hashed_buckets_follow_murmur3(spark):
    rows = [(0, "Spark spark  SPARK\tjava 中文句子。"), (1, "a b c d e f g h")]
    tf = text.term_frequencies(text.documents(corpus(spark, rows)), 20).collect()
    for label, sentence in rows:
        expected = Counter()
        for term in sentence.lower().split():
            expected[murmur3_32(term.encode("utf-8")) % 20] += 1
        got = {r.bucket: r.term_count for r in tf if r.label == label}
        assert got == dict(expected)


def test_hashed_tf_idf_weights(spark):
    weighted = text.hashed_tf_idf(text.documents(corpus(spark)), 20).collect()
    n = len(SENTENCES)
    doc_freq = Counter(r.bucket for r in weighted)
    for r in weighted:
        assert abs(r.idf - math.log((n + 1) / (doc_freq[r.bucket] + 1))) < 1e-12
        assert abs(r.weight - r.term_count * r.idf) < 1e-12


def test_segmentation_overlaps_and_stop_words(spark):
    dictionary = spark.createDataFrame(
        [("中华", "main"), ("华人", "main"), ("人民", "main"), ("共和国", "main"), ("共和", "main"), (" 云店", "ext"),
         ("的", "stop"), ("The", "stop"), ("", "main")],
        "word string, kind string",
    )
    # made-up sentences for the test
    docs = corpus(spark, [(0, "中华人民的共和国 The Cloud云店!"), (1, "中华x9"), (2, None)])
    out = {r.token: (r.occurrences, r.documents) for r in text.segment_corpus(docs, dictionary).collect()}
    assert out == {
        "中华": (2, 2), "华人": (1, 1), "人民": (1, 1), "共和": (1, 1), "共和国": (1, 1),
        "cloud": (1, 1), "云店": (1, 1), "x9": (1, 1),
    }


def test_tokenize_and_explode(spark):
    docs = corpus(spark, [(0, "A  b\tC"), (1, ""), (2, None)])
    toks = {r.label: r.tokens for r in text.tokenize(docs).collect()}
    assert toks == {0: ["a", "b", "c"], 1: [], 2: []}
    pieces = [(r.label, r.token) for r in text.explode_tokens(docs).collect()]
    assert pieces == [(0, "A"), (0, "b\tC")]


def test_empty_corpus_has_no_weights(spark):
    assert text.hashed_tf_idf(text.documents(corpus(spark, []))).count() == 0
