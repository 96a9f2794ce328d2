"""Operators on documents, each against a plain version of what it promises. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplens.llm import near_duplicates, packing, quality_rules, repeated_passages

SCHEMA = "doc_id long, text string, kept string, failed_rule string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    long, copy = prose(1, 400), prose(2, 120)
    edited = copy.split()
    edited[50] = "changed"
    rows = [None, "", " \n\t", "one", "é😀 ü", long, copy, copy, copy.replace(" ", "\n"), " ".join(edited), "na " * 3000]
    rows += [long[:900] + prose(3, 100), prose(4, 90) + long[300:1200], "x" * 500, "line one\nline one\n\n" * 20, prose(5, 9)]
    return [(i, text) for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two columns carry names that operators use for their own.
    return spark.createDataFrame([(i, t, "k", "f") for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_match_a_plain_count(docs, texts):
    m = quality_rules.measures(F.col("text"))
    found = {r.doc_id: r for r in docs.select("doc_id", m["words"].alias("w"), m["lines"].alias("x"), m["n_symbols"].alias("s")).collect()}
    for i, text in texts:
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        covered = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row.w.n_words, row.w.word_chars, row.w.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.x.n_lines, row.x.n_dup_lines) == (len(lines), len(lines) - len(set(lines)))


def test_rule_order_changes_no_verdict(docs, empty):
    rules = quality_rules.default_rules(quality_rules.measures(F.col("text")))
    kept = [
        {r.doc_id for r in quality_rules.apply_rules(docs, order).where("failed_rule is null").collect()}
        for order in (rules, rules[::-1], quality_rules.order_rules(docs, rules, 10))
    ]
    assert kept[0] == kept[1] == kept[2] and {5, 6, 11, 12} <= kept[0] and not {0, 1, 3, 10} & kept[0]
    assert quality_rules.order_rules(empty, rules) == rules
    assert quality_rules.apply_rules(empty, rules).count() == 0


def test_near_duplicate_classes(docs, empty):
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert [classes[i] for i in (6, 7, 8, 9)] == [6] * 4
    assert [classes[i] for i in (0, 1, 2)] == [0] * 3  # texts without words are alike
    assert all(classes[i] == i for i in (3, 4, 5, 10, 11, 12, 13, 14, 15)) and len(classes) == 16
    assert near_duplicates.duplicate_classes(empty).count() == 0


def test_a_large_group_of_near_copies_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", 5000)
    base = prose(7, 150).split()
    rows = []
    for i in range(60):
        words = list(base)
        for k in random.Random(i).sample(range(150), i % 4):
            words[k] = f"w{i}"
        rows.append((i, " ".join(words), "", ""))
    bags = [Counter(zip(*(t.split()[k:] for k in range(5)))) for _, t, _, _ in rows]
    root = list(range(60))
    for i in range(60):
        for j in range(i):
            if sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i] for i in range(60)] == root


def test_signatures_estimate_weighted_similarity():
    shared, own, other = range(100), range(100, 150), range(200, 240)
    a = Counter(shared) + Counter(own) + Counter(range(50))
    b = Counter(shared) + Counter(other) + Counter(range(30))
    similarity = sum((a & b).values()) / sum((a | b).values())
    text = np.array([0] * len(a) + [1] * len(b))
    signature = near_duplicates.bag_min_hash(
        text, np.array([*a, *b], dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.array([*a.values(), *b.values()]), 2, 4000
    )
    assert abs((signature[0] == signature[1]).mean() - similarity) < 0.04


@pytest.mark.parametrize("crowded", [2000, 1])
def test_repeated_passages_match_a_plain_search(docs, texts, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    found = {r.doc_id: r for r in repeated_passages.cut_documents(docs).collect()}
    data = {i: (text or "").encode() for i, text in texts}
    places = Counter(d[k : k + 200] for d in data.values() for k in range(len(d) - 199))
    for i, d in data.items():
        gone = {k + j for k in range(len(d) - 199) if places[d[k : k + 200]] > 1 for j in range(200)}
        if not gone:
            assert i not in found
            continue
        kept = bytes(c for k, c in enumerate(d) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (bytes(found[i].kept), found[i].n_removed, found[i].n_spans) == (kept, len(gone), spans)


def test_no_repeats_in_an_empty_table(empty):
    assert repeated_passages.cut_documents(empty).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, packing.rank_file(folder), capacity=256)
    packed = packing.pack(pieces, capacity=256)
    rows = packed.orderBy("doc_id", "piece").collect()
    for i, text in texts:
        own = [r for r in rows if r.doc_id == i]
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist() == ids
        assert all(r.length == 256 for r in own[1:]) and [r.piece for r in own] == list(range(len(own)))
    for sequence in packing.sequences(packed).collect():
        own = sorted((r for r in rows if r.sequence_id == sequence.sequence_id), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert bytes(sequence.tokens) == b"".join(bytes(r.tokens) for r in own) and len(sequence.tokens) <= 4 * 256
    assert packing.pack(packing.token_pieces(empty, packing.rank_file(folder))).count() == 0


def test_pieces_that_fit_nowhere_get_no_place(spark):
    pieces = spark.createDataFrame([(1, 5), (2, None), (3, 11), (4, 5), (5, 0)], "id long, length int")
    placed = {r.id: (r.sequence_id, r.offset) for r in packing.pack(pieces, capacity=10).collect()}
    assert placed[2] == placed[3] == placed[5] == (None, None) and {placed[1], placed[4]} == {(0, 0), (0, 5)}


def test_plan_uses_few_sequences_and_rows():
    rng = np.random.default_rng(0)
    lengths = np.minimum(512, rng.lognormal(5, 1, 50_000).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    plan = packing.plan_packing(counts, 512)
    assert len(plan) < 4 * 512 * 9
    last = plan.loc[plan.sequence.idxmax()]
    assert last.sequence < 1.02 * lengths.sum() / 512


def test_digest_of_kept_text_is_reproducible(docs):
    digests = [
        sorted(hashlib.sha256(bytes(r.kept)).hexdigest() for r in repeated_passages.cut_documents(d).collect())
        for d in (docs, docs.repartition(5))
    ]
    assert digests[0] == digests[1]


def test_odd_texts_have_the_tokenizers_ids(spark):
    texts = ["a <|endoftext|>b", " " * 1_000_000 + "x", "\n" * 9_999 + " y", "x" * 300_000, "!" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, packing.rank_file(), capacity=2_000_000).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for p in pieces:
        assert np.frombuffer(p.tokens, "<u4").tolist() == [*tokenizer.encode(texts[p.doc_id], add_special_tokens=False).ids, 0]
    assert len(pieces) == len(texts)
