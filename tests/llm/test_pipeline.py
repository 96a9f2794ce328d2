"""The stages one after another, on a small corpus made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import packing


def test_stages(spark, tmp_path):
    rng = random.Random(1)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n))

    passage = text(60)
    rows = [(i, text(80)) for i in range(8)]
    rows += [(8, rows[0][1]), (9, f"{text(60)} {passage}"), (10, f"{passage} {text(60)}"), (11, None), (12, "spam " * 90)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    full = [(i, t, "en", "src0", len(t or "")) for i, t in rows]
    spark.createDataFrame(full, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.schema == spark.read.parquet(str(tmp_path / "documents.parquet")).schema
        kept.append({r.doc_id for r in docs.collect()})
    assert kept == [set(range(11)), set(range(11)), set(range(8)) | {9, 10}, set(range(8)) | {9, 10}]
    assert all(passage[50:100] not in r.text and r.n_chars == len(r.text) for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == kept[-1]

    # The texts can be read back from the sequences.
    sequences = {r.sequence_id: np.frombuffer(r.tokens, "<u2") for r in packing.sequences(spark.createDataFrame(packed)).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in packed)
    tokens = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        tokens[r.doc_id] += sequences[r.sequence_id][r.offset : r.offset + r.length].tolist()
    tokenizer = Tokenizer.from_file(packing.rank_file().replace(".tiktoken", ".json"))
    assert all(ids[-1] == 0 for ids in tokens.values())
    assert {i: tokenizer.decode(ids[:-1]) for i, ids in tokens.items()} == {r.doc_id: r.text for r in docs.collect()}

    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0


def test_rows_that_repeat_a_doc_id(spark, tmp_path):
    rng = random.Random(2)

    def text(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 8))) for _ in range(n))

    passage, twice, edited = text(60), text(80), text(90)
    long, short, other = text(150), text(60), text(70)
    rows = [(0, twice), (0, twice), (1, f"{long} {passage}"), (1, f"{passage} {short}"), (2, f"{other} {passage}")]
    rows += [(3, edited), (3, f"{edited} again"), (4, twice), (4, text(75))]
    full = [(i, t, "en", "src0", len(t), f"row of {i}", f"rule of {i}", i) for i, t in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string, failed_rule string, text_left long"
    spark.createDataFrame(full, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
    left = sorted((r.doc_id, r.text) for r in docs.collect())
    # Columns that happen to be named like the stages' own keep their values.
    assert all((r.row, r.failed_rule, r.text_left) == (f"row of {r.doc_id}", f"rule of {r.doc_id}", r.doc_id) for r in docs.collect())
    assert [i for i, _ in left] == [0, 1, 1, 2, 3, 4]
    texts = [t for _, t in left]
    assert twice in texts and rows[-1][1] in texts and any(t.startswith(edited) for t in texts)
    # A letter beside the passage goes with it where two documents happen to have the same one there.
    assert all(any(own[5:-5] in t and len(t) < len(own) + 10 for t in texts) for own in (long, short, other))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [0, 1, 1, 2, 3, 4] and all(r.length > 50 for r in packed)
