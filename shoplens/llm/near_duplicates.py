"""Near-duplicate texts by weighted Jaccard similarity of their five-word shingles.

1. Every text gets a BagMinHash signature of its multiset of shingles. A shingle with count w owns the stretch (0, w] of a
   weight axis, which is cut into blocks that double in length. Each block holds a Poisson process whose points have an
   arrival time, a height within the block and a register; a text sees the points up to its own w. The earliest point
   seen by a register is its value, so two texts agree in a register with the probability of their weighted Jaccard
   similarity. Points are drawn in order of time and only as far as the slowest register needs.
2. Texts that agree in a whole band of registers are put into one neighbourhood.
3. Within a neighbourhood the multisets themselves are compared, and texts of at least the wanted similarity are linked.
   The search follows links from text to text and looks only at texts it has not reached yet, so a large group of
   copies never turns into all its pairs. Large neighbourhoods are split into blocks, compared two at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.quality_rules import words
from shoplens.llm.storage import limit_batches, small_side, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHINGLE = 5
BANDS, ROWS = 25, 5
#: Characters of text that one block of a neighbourhood holds, on average at most.
BLOCK_CHARS = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_bags(word_hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of texts laid end to end: arrays (text, shingle, count), ordered by text.

    Text i has the words ``starts[i]`` up to ``starts[i + 1]``; texts shorter than a shingle have none.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    n = max(len(word_hashes) - SHINGLE + 1, 0)
    shingles = np.zeros(n, dtype=np.uint64)
    for k in range(SHINGLE):
        shingles = _mix(shingles * np.uint64(3) + word_hashes[k : k + n].view(np.uint64))
    inside = text[:n] == text[SHINGLE - 1 :] if n else np.zeros(0, dtype=bool)
    text, shingles = text[:n][inside], shingles[inside]
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    first = np.ones(len(text), dtype=bool)
    first[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    at = np.flatnonzero(first)
    return text[at], shingles[at], np.diff(np.append(at, len(text)))


def bag_min_hash(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """Signatures (n_texts x registers) of the given bags; texts without shingles keep zeros."""
    # One entry for each block of the weight axis that a shingle's count reaches into: (0, 1], (1, 2], (2, 4], ...
    blocks = np.ceil(np.log2(count)).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(count)), blocks)
    level = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    span = np.maximum(low, 1.0)
    seed = _mix(shingle[owner] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner_text, reach = text[owner], count[owner].astype(float)

    signature = np.zeros((n_texts, registers), dtype=np.uint64)
    weight = np.bincount(text, weights=count, minlength=n_texts)
    horizon = registers * (np.log(registers) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        rows = np.flatnonzero(open_texts[owner_text])
        time = np.zeros(len(rows))
        slots, times, values = [], [], []
        step = 0
        while len(rows):
            step += 1
            draw = _mix(seed[rows] + np.uint64(step * 0xD1B54A32D192ED03 % 2**64))
            time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / span[rows]
            near = time < horizon[owner_text[rows]]
            rows, time, draw = rows[near], time[near], _mix(draw[near] + np.uint64(1))
            height = low[rows] + span[rows] * ((draw >> np.uint64(32)).astype(float) + 1) * 2.0**-32
            seen = height <= reach[rows]
            register = (draw[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            slots.append(owner_text[rows[seen]] * registers + register.astype(np.int64))
            times.append(time[seen])
            values.append(_mix(draw[seen]) | np.uint64(1))
        slot, value = np.concatenate(slots), np.concatenate(values)
        latest_first = np.argsort(-np.concatenate(times), kind="stable")
        flat = np.zeros(n_texts * registers, dtype=np.uint64)
        flat[slot[latest_first]] = value[latest_first]  # the earliest point is written last
        found = flat.reshape(n_texts, registers)
        full = open_texts & (found != 0).all(axis=1)
        signature[full] = found[full]
        open_texts &= ~full
        horizon = horizon * 2
    return signature


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns doc_id and bands (one hash for each band, none for texts without shingles) from doc_id and word hashes."""
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            batch = whole.slice(at, 200)
            lists = batch.column("words")
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            text, shingle, count = shingle_bags(lists.flatten().to_numpy(), starts)
            signature = bag_min_hash(text, shingle, count, batch.num_rows, BANDS * ROWS)
            keys = np.zeros((batch.num_rows, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = _mix(keys * np.uint64(3) + signature[:, row::ROWS])
            some = signature[:, 0] != 0
            ends = np.concatenate([[0], np.cumsum(np.where(some, BANDS, 0))]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[some].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bands], names=["doc_id", "bands"])


def linked_texts(texts: list[str], similarity: float) -> np.ndarray:
    """For each text the first text of its component, where texts of at least the given similarity are linked."""
    ids: dict[str, int] = {}
    split = [[ids.setdefault(w, len(ids)) for w in WORD.findall(t)] for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in split])])
    text, shingle, count = shingle_bags(np.array([i for x in split for i in x], dtype=np.int64), starts)
    _, shingle = np.unique(shingle, return_inverse=True)
    total = np.bincount(text, weights=count, minlength=len(texts)).astype(np.int64)
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    wanted = np.zeros(shingle.max(initial=-1) + 1, dtype=count.dtype)
    root = np.arange(len(texts))
    apart = np.flatnonzero(total > 0)  # the texts that no link has reached yet, and their shingles end to end
    sizes = np.diff(begin)[apart]
    member, member_count = shingle, count

    def leave(gone: np.ndarray) -> None:
        nonlocal apart, sizes, member, member_count
        stay = np.repeat(~gone, sizes)
        member, member_count, apart, sizes = member[stay], member_count[stay], apart[~gone], sizes[~gone]

    while len(apart) > 1:
        first = apart[0]
        queue = [first]
        leave(apart == first)
        while queue and len(apart):
            x = queue.pop()
            own = slice(begin[x], begin[x + 1])
            wanted[shingle[own]] = count[own]
            shared = np.add.reduceat(np.minimum(wanted[member], member_count), np.cumsum(sizes) - sizes)
            wanted[shingle[own]] = 0
            near = shared >= similarity * (total[apart] + total[x] - shared) - 1e-9
            if near.any():
                root[apart[near]] = first
                queue.extend(apart[near])
                leave(near)
    return root


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Rows (doc_id, class_id): one for each document; a class is named by its smallest doc_id.

    Documents with the same words in the same order share a class, and so do documents whose multisets of five-word
    shingles have a weighted Jaccard similarity of at least ``similarity``, directly or through others. Texts of fewer
    than five words (null and empty ones included) are alike only if their words are the same. Rows with a null doc_id
    take no part, and rows that repeat a doc_id are one document if their texts agree; otherwise the id's texts share a
    class. Columns other than doc_id and text are ignored.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    hashed = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id",
        F.unhex(F.md5(F.array_join("words", " "))).alias("content"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("words"),
    )
    texts = stored(hashed.drop("words"))
    copied = stored(texts.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    bands = stored(hashed.select("doc_id", "words").mapInArrow(_band_keys, "doc_id long, bands array<long>"))

    # One text of each group of copies stands for them all.
    posted = bands.join(copied.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", F.explode("bands").alias("band")
    )
    shared = posted.groupBy("band").agg(F.min("doc_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    near = components(posted.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    near = near.withColumnsRenamed({"node": "doc_id", "component": "neighbourhood"})

    sizes = near.join(texts, "doc_id").groupBy("neighbourhood").agg(F.sum("chars").alias("chars"))
    blocks = sizes.select("neighbourhood", F.ceil(F.col("chars") / BLOCK_CHARS).cast("int").alias("blocks"))
    placed = near.join(blocks, "neighbourhood").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where(
        "blocks = 1 or block <> other"
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id", ignore_index=True)
        root = linked_texts(group.text.fillna("").tolist(), similarity)
        return pd.DataFrame({"a": group.doc_id, "b": group.doc_id.to_numpy()[root]})

    links = (
        docs.join(small_side(paired), "doc_id")
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
        .groupBy("neighbourhood", "i", "j")
        .applyInPandas(link, "a long, b long")
    )
    same = texts.join(copied.where("copies > 1"), "content").select("doc_id", "first")
    classes = components(links.union(same))
    named = texts.select("doc_id").distinct().join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return named.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
