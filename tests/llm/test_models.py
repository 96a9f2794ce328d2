"""Classifiers, the language model, subwords, archives and the vector index on small inputs made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import language_model, permutation_index, quality_classifier, subwords, toxicity, web_archive

SYLLABLES = ["ka", "lo", "mi", "ner", "tu", "vas", "re", "sol", "pi", "den", "gra", "ho"]
INSULTS = ["zorkhead", "blimpface", "grubling"]


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents 0 to 299: every third is bad (shouted symbols), every fourth is toxic. And a null, an empty text."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(300):
        words = prose(rng, 60)
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        text = " ".join(f"{w.upper()}!!#" if i % 3 == 0 else w for w in words)
        rows.append((i, text, 0.5))
        labels.append((i, int(i % 3 > 0), int(i % 4 == 0)))
    rows += [(300, None, 0.5), (301, "", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3).cache()
    return docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(
    ("label", "fit", "score"),
    [
        ("quality", quality_classifier.fit, quality_classifier.quality_score),
        ("toxic", toxicity.fit, toxicity.toxicity_score),
    ],
)
def test_classifiers_on_held_out_documents(corpus, label, fit, score):
    docs, labels = corpus
    model = fit(docs, labels.where("doc_id % 5 <> 0"), label)
    scored = {r.doc_id: r.s for r in docs.select("doc_id", score(F.col("text"), model).alias("s")).collect()}
    assert len(scored) == 302 and all(0 <= s <= 1 for s in scored.values())
    held = labels.where("doc_id % 5 = 0").collect()
    assert sum((scored[r.doc_id] >= 0.5) == bool(r[label]) for r in held) >= 0.95 * len(held)
    unlearned = fit(docs.limit(0), labels.limit(0), label)
    assert {r[0] for r in docs.select(score(F.col("text"), unlearned)).collect()} == {0.5}


def test_disguised_words_are_restored(corpus):
    characters = toxicity.character_model(corpus[0])
    hidden = {"z0rkhead": "zorkhead", "g.r.u.b.l.i.n.g": "grubling", "b1impf@ce": "blimpface", "grrrrubling": "grubling"}
    assert {word: toxicity.restore(word, characters) for word in hidden} == hidden


def test_language_model_counts_and_gain(corpus):
    docs, _ = corpus
    held_out = F.col("doc_id") % 7 == 2
    found = {r.doc_id: r for r in language_model.score_documents(docs, held_out).collect()}
    tokens = {r.doc_id: [*(r.text or "").lower().split(), "\n"] for r in docs.collect()}
    counts = Counter(w for i, words in tokens.items() if i % 7 != 2 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0 and row.held_out == (i % 7 == 2)
    # Contexts must help: byte frequencies alone give the held-out texts a far lower probability.
    spelled = {i: "".join(f"{w} " for w in words[:-1]) + "\n" for i, words in tokens.items()}
    seen = Counter("".join(text for i, text in spelled.items() if i % 7 != 2))
    alone = sum(math.log10(seen[c] / seen.total()) for i, text in spelled.items() if i % 7 == 2 for c in text)
    assert sum(r.score for r in found.values() if r.held_out) > 0.75 * alone
    assert language_model.score_documents(docs.limit(0), held_out).count() == 0


@pytest.mark.parametrize("chunks_in_a_block", [4096, 1])
def test_language_model_equals_a_plain_one(corpus, spark, monkeypatch, chunks_in_a_block):
    """The same scores from dictionaries of all counts, with the learned weights."""
    learned = []
    learn = language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *tables: learned.append(learn(*tables)) or learned[-1])
    monkeypatch.setattr(language_model, "BLOCK_CHUNKS", chunks_in_a_block)
    docs = corpus[0]
    found = {r.doc_id: r.score for r in language_model.score_documents(docs, F.col("doc_id") % 7 == 2).collect()}

    forms = {r.doc_id: "\n" * 6 + "".join(f"{w} " for w in (r.text or "").lower().split()) + "\n" for r in docs.collect()}
    grams, contexts = Counter(), Counter()
    for i, form in forms.items():
        for at in range(6, len(form)) if i % 7 != 2 else ():
            for k in range(7):
                grams[form[at - k : at + 1]] += 1
                contexts[form[at - k : at]] += 1
    weights = learned[0]
    assert ((weights >= 0) & (weights <= 1)).all() and weights[1:].max() > 0.5
    for i, form in forms.items():
        score = 0
        for at in range(6, len(form)):
            p = 1 / 256
            for k in range(7):
                seen = contexts[form[at - k : at]]
                weight = weights[k, seen.bit_length()]
                p = weight * grams[form[at - k : at + 1]] / max(seen, 1) + (1 - weight) * p
            score += math.log10(p)
        assert found[i] == pytest.approx(score, rel=1e-4, abs=1e-3)


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 10)
    pieces = list(language_model._pieces("One two three " + "x" * 25 + " four"))
    assert b"".join(piece[6:] for piece in pieces) == b"one two three " + b"x" * 25 + b" four \n"
    assert all(piece.endswith((b" ", b"\n")) for piece in pieces)
    assert all(after[:6] == before[-6:] for before, after in zip(pieces, pieces[1:], strict=False))


def test_disguised_insults_score_as_toxic(spark):
    """The words, insults included, are made up for the test."""
    rng, rows = random.Random(7), []
    for i in range(200):
        insults = rng.choices(["snorkhead", "imblefrog"], k=3) if i % 2 else []
        rows.append((i, " ".join([*prose(rng, 40), *insults])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as toxic"))
    spellings = ["$norkhead", "!mblefrog", "($norkhead!)", "iimblefrog", "snorkheadd", "kalo a s n o r k h e a d", "i m b l e f r o g a"]
    texts = spark.createDataFrame([(w, f"{w} {' '.join(prose(rng, 20))}") for w in [*spellings, "kalo"]], "word string, text string")
    scored = {r.word: r.s for r in texts.select("word", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()}
    assert scored.pop("kalo") < 0.5 and all(s >= 0.5 for s in scored.values()), scored


def test_segmentations_are_distinct_and_follow_their_probabilities():
    vocab = subwords.vocabulary(subwords.model_file())
    words = subwords._words("the cat")
    lattice = subwords.Lattice(words, vocab)
    first, chance = Counter(), {}
    for seed in range(2000):
        samples = subwords.sample_segmentations(lattice, np.arange(len(words)), 3, np.random.default_rng(seed))
        keys = [tuple(subwords.piece_ids(lattice, path, vocab).tolist()) for path, *_ in samples]
        assert len(set(keys)) == 3 and [s[2] for s in samples] == sorted((s[2] for s in samples), reverse=True)
        first[keys[0]] += 1
        chance |= {k: math.exp(s[1]) for k, s in zip(keys, samples, strict=True)}
    assert sum(chance.values()) == pytest.approx(1, abs=0.01)
    assert all(abs(n / 2000 - chance[k]) < 0.04 for k, n in first.items())


@pytest.mark.parametrize(
    "text", ["an international relationship", "a     b", "internationalrelationships/professional" * 3, "漢字" * 200 + "the" * 30]
)
def test_segmentations_use_all_pieces(spark, text):
    vocab = subwords.vocabulary(subwords.model_file())
    chance = {vocab.pieces[i]: p for _, ids, scores in vocab.by_length for i, p in zip(ids, scores, strict=True)}
    assert max(map(len, chance)) == max(len(p) for p in vocab.pieces if not p.startswith("<"))
    whole = "▁" + text.replace(" ", "▁")
    behind = [0.0]  # log of the summed probability of all segmentations, from the text's end backwards
    for i in reversed(range(len(whole))):
        ways = [math.log(chance[whole[i:j]]) + behind[i - j] for j in range(i + 1, min(i + 16, len(whole)) + 1) if whole[i:j] in chance]
        if whole[i] not in chance:
            ways.append(math.log(subwords.UNKNOWN) + behind[-1])
        behind.append(float(np.logaddexp.reduce(ways)))
    docs = spark.createDataFrame([(5, text)], "doc_id long, text string")
    for r in subwords.sampled_encodings(docs, subwords.model_file(), k=3).collect():
        ids = np.frombuffer(r.ids, "<i4").tolist()
        n_bytes = sum(i in vocab.byte_ids for i in ids)
        known = sum(math.log(chance[vocab.pieces[i]]) for i in ids if i not in vocab.byte_ids)
        assert r.log_prob == pytest.approx(known + n_bytes / 3 * math.log(subwords.UNKNOWN) - behind[-1], abs=1e-3)


def test_every_beginning_of_a_piece_is_listed():
    vocab = subwords.vocabulary(subwords.model_file())
    longest = len(vocab.by_length)
    piece = next(p for p in vocab.pieces if len(p) == longest and not p.startswith("<"))
    hashed = np.zeros(1, dtype=np.uint64)
    for char, (known, ids, scores) in zip(piece, vocab.by_length, strict=True):
        hashed = subwords._extend(hashed, np.array([ord(char)], dtype=np.uint64))
        at = np.flatnonzero(known == hashed)
        assert len(at) == 1
        assert (ids[at[0]] >= 0) == (scores[at[0]] > 0)
    assert vocab.pieces[ids[at[0]]] == piece


def test_lattices_hold_only_the_pieces_that_fit():
    vocab = subwords.vocabulary(subwords.model_file())
    pieces = {vocab.pieces[i] for _, ids, _ in vocab.by_length for i in ids if i >= 0}
    words = [" international", " the", " 漢x"]
    spelled = [w.replace(" ", "▁") for w in words]
    fitting = sum(w[i:j] in pieces or j == i + 1 for w in spelled for i in range(len(w)) for j in range(i + 1, len(w) + 1))
    lattice = subwords.Lattice(words, vocab)
    assert lattice.chance.size == lattice.ids.size == fitting


def test_texts_sampled_together_get_the_samples_they_get_alone():
    vocab = subwords.vocabulary(subwords.model_file())
    words = subwords._words("an international relationship of the professional kind")
    lattice = subwords.Lattice(words, vocab)
    texts = [np.arange(len(words)), np.array([0]), np.array([3, 1, 3, 2])]
    together = subwords.sample_texts(lattice, texts, 4, [np.random.default_rng(i) for i in range(3)])
    for i, samples in enumerate(together):
        alone = subwords.sample_segmentations(lattice, texts[i], 4, np.random.default_rng(i))
        assert [(path.tolist(), *scores) for path, *scores in samples] == [(path.tolist(), *scores) for path, *scores in alone]


def test_subwords_decode_to_the_text(spark):
    texts = [None, "", " ", "two  spaces and a\nline", "Ünï▁code 😀 漢字", "x" * 300, " leading", "tab\tend "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = subwords.sampled_encodings(docs, subwords.model_file(), k=3)
    back = samples.select("doc_id", "ids", subwords.decoded(F.col("ids"), subwords.model_file()).alias("text")).collect()
    assert {r.doc_id for r in back} == set(range(8)) and all(r.text == (texts[r.doc_id] or "") for r in back)
    assert len({(r.doc_id, bytes(r.ids)) for r in back}) == len(back)


def test_archive_round_trip(spark):
    page = "<html>" + "é" * 100
    rows = [(5, "http://a.example/x", page), (3, "http://www.b.example/?q=1", page), (9, None, page), (1, "bad url\r\n", "short")]
    rows += [(2, "http://a.example/x", None), (4, "http://[broken", "short"), (6, "http://c.example:8080/", "z" * 200_000)]
    archive = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3))
    records = {r.page_id: r for r in web_archive.read_archive(spark, archive).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in records.items()} == {
        5: ("revisit", 3), 9: ("revisit", 3), **{i: ("response", None) for i in (1, 2, 3, 4, 6)}
    }
    assert all(records[i].payload_bytes == len((html or "").encode()) for i, _, html in rows)
    assert bytes(records[3].payload).decode() == page and records[5].payload_digest == records[3].payload_digest
    assert sorted(r["page_id"] for r in web_archive.find_page(archive, "http://a.example/x")) == [2, 5]
    assert web_archive.find_page(archive, "http://nowhere.example/") == []
    nothing = web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert web_archive.read_archive(spark, nothing).count() == 0


def test_nearest_vectors_with_copies_and_unusable_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(400, 16))
    vectors[100:180] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = permutation_index.build_index(table, copies=11)
    queries = table.where("vec_id % 20 = 0 or vec_id > 899").withColumnRenamed("vec_id", "query_id")
    found = permutation_index.search(index, queries, 10).toPandas()
    hits = 0
    for i in range(0, 400, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:10]
        own = found[found.query_id == i].sort_values("rank")
        assert len(own) == 10 and np.allclose(own.score, scores[own.vec_id])
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 200 and set(found.query_id) == set(range(0, 400, 20))
    assert permutation_index.build_index(table.where("vec_id > 899 and vec_id < 904"), copies=11) is None


def test_archive_keeps_payloads_of_very_large_ids(spark):
    low = 2**53
    same = "<p>same page</p>" * 20
    rows = [(low + 1, "a.org/1", same), (low + 3, "a.org/2", same), (low + 5, "a.org/3", "alone " * 30), (low + 7, "a.org/4", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    records = {r.page_id: r for r in web_archive.read_archive(spark, web_archive.write_archive(pages)).collect()}
    assert {i: r.refers_to for i, r in records.items()} == {low + 1: None, low + 3: low + 1, low + 5: None, low + 7: None}
    payloads = {i: r.payload and bytes(r.payload).decode() for i, r in records.items()}
    assert payloads[low + 1] == same and payloads[low + 3] is None and payloads[low + 5] == "alone " * 30
