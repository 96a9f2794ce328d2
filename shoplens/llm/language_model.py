"""A character n-gram language model with deleted interpolation, and a word-frequency baseline.

Texts are taken as words in lower case (A to Z only), a space after each, and an end. The model gives each byte a
probability after the six before it. For every context length from none to six there is a maximum-likelihood estimate,
and each is mixed with the mixture of the shorter ones. How far a context is trusted depends on how often it was seen:
contexts fall into buckets by the logarithm of their frequency, and each bucket's weight is learned by expectation
maximisation on documents that were left out of the counts. Afterwards these are counted as well.

Neither the n-grams nor the words of a corpus fit one machine, and as table rows they would take many times the space of
the texts. Texts are packed into chunks, and a chunk's distinct n-grams and words are dealt out to shards, as one compressed
list for each shard. A shard adds up the counts of its lists, notes where each list's entries stand in the sum, and answers
each with a list of the same length. An n-gram's shard follows from the three bytes before its last, so all longer contexts are complete there; the counts of shorter
contexts are one small table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import limit_batches, stored

#: Bytes in the longest context.
CONTEXT = 6
#: Context bytes that choose an n-gram's shard.
SHARD_CONTEXT = 3
#: Shards of the n-grams; the words have as many, numbered after them.
SHARDS = 256
#: Bytes of text in a chunk. Longer documents are cut between words.
CHUNK_BYTES = 6_000_000
#: Chunks whose lists a shard takes in at once.
BLOCK_CHUNKS = 4096
#: Blocks whose sums are added up at once.
FAN_IN = 64
#: Parts of a unit to which an n-gram's log10 probability is rounded on its way back to the texts.
PRECISION = 4096
BUCKETS = 40
EM_STEPS = 8
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HELD_OUT, COUNTED, DELETED = 0, 1, 2


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second bytes, and so on."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("i8").ravel()


def _squeeze_sorted(keys: np.ndarray) -> bytes:
    return _squeeze(np.diff(keys, prepend=0))


def _expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_expand(data))


def _pieces(text: str) -> Iterator[bytes]:
    """The normal form of a text, in pieces of at most CHUNK_BYTES if its words allow, each after the CONTEXT bytes before it."""
    words = text.encode().translate(LOWER).split()  # bytes are split at ASCII white space only
    form = b"\n" * CONTEXT + b"".join(w + b" " for w in words) + b"\n"
    start = CONTEXT
    while len(form) - start > CHUNK_BYTES:
        end = form.rfind(b" ", start, start + CHUNK_BYTES) + 1 or form.find(b" ", start + CHUNK_BYTES) + 1
        if not end:
            break
        yield form[start - CONTEXT : end]
        start = end
    yield form[start - CONTEXT :]


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (chunk, rows, doc_ids, parts, sizes, text): the pieces of many documents end to end. ``rows`` numbers the documents."""
    first = TaskContext.get().partitionId() << 32
    row, chunk, held, size = first, first, [], 0

    def packed() -> pd.DataFrame:
        rows, ids, parts, texts = zip(*held, strict=True)
        fields = {
            "chunk": chunk,
            "rows": np.array(rows, "i8").tobytes(),
            "doc_ids": np.array(ids, "i8").tobytes(),
            "parts": np.array(parts, "i1").tobytes(),
            "sizes": np.array([len(t) for t in texts], "i8").tobytes(),
            "text": zstandard.compress(b"".join(texts), 3),
        }
        return pd.DataFrame([fields])

    for batch in batches:
        for doc_id, text, part in zip(batch.doc_id, batch.text, batch.part, strict=True):
            for piece in _pieces(text):
                if held and size + len(piece) > CHUNK_BYTES:
                    yield packed()
                    chunk, held, size = chunk + 1, [], 0
                held.append((row, doc_id, part, piece))
                size += len(piece)
            row += 1
    if held:
        yield packed()


class _Chunk:
    """The n-grams and words of a packed chunk, as numbers in the order of the text.

    An n-gram's highest byte is the one before its last, then come those further back; its last byte is the lowest. Words are
    hashes of 61 bits.
    """

    def __init__(self, row):
        self.rows, self.doc_ids = np.frombuffer(row.rows, "i8"), np.frombuffer(row.doc_ids, "i8")
        self.parts = np.frombuffer(row.parts, "i1")
        sizes = np.frombuffer(row.sizes, "i8")
        text = np.frombuffer(zstandard.decompress(row.text), np.uint8)
        n = len(text) - CONTEXT
        grams = np.zeros(n, np.int64)
        for back in [*range(1, CONTEXT + 1), 0]:
            grams <<= 8
            grams |= text[CONTEXT - back : CONTEXT - back + n]
        # A piece's first n-gram ends at its first own byte; those that reach into the next piece are left out.
        starts = np.cumsum(sizes) - sizes
        inside = np.ones(n, dtype=bool)
        for k in range(1, CONTEXT + 1):
            inside[starts[1:] - k] = False
        self.grams = grams[inside]
        self.gram_doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes - CONTEXT)

        own = text[CONTEXT:][inside]
        last = (own == 32) | (own == 10)  # a word ends with its space, and the end is a token of its own
        begins = np.flatnonzero(np.concatenate([[True], last[:-1]]))
        place = np.arange(len(own)) - np.repeat(begins, np.diff(np.append(begins, len(own))))
        mixed = (own.astype(np.uint64) + np.uint64(1) + (place.astype(np.uint64) << np.uint64(8))) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.words = (np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), begins) >> np.uint64(3)).view("i8")
        self.word_doc = self.gram_doc[begins]


def _shards(keys: np.ndarray, is_word: bool) -> np.ndarray:
    if is_word:
        return (SHARDS + keys % SHARDS).astype(np.uint16)
    context = keys >> 8 * (CONTEXT + 1 - SHARD_CONTEXT)
    return ((context * 0x9E3779B1 >> 20) % SHARDS).astype(np.uint16)


def _lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each chunk holds: for each shard a row with its distinct keys in ascending order and how often each occurs."""
    for batch in batches:
        for row in batch.itertuples():
            chunk, found = _Chunk(row), []
            for is_word, values, docs in ((False, chunk.grams, chunk.gram_doc), (True, chunk.words, chunk.word_doc)):
                marked = np.sort(values << 2 | chunk.parts[docs])
                keys, part = marked >> 2, marked & 3
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                counted, deleted = (np.add.reduceat((part == p).astype("i8"), first) for p in (COUNTED, DELETED))
                keys = keys[first]
                shards = _shards(keys, is_word)
                order = np.argsort(shards, kind="stable")
                shard, begins = np.unique(shards[order], return_index=True)
                for s, own in zip(shard, np.split(order, begins[1:]), strict=True):
                    found.append((row.chunk, s, _squeeze_sorted(keys[own]), _squeeze(counted[own]), _squeeze(deleted[own])))
            yield pd.DataFrame(found, columns=["chunk", "shard", "keys", "counted", "deleted"])


def _sums(lists: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Distinct keys and summed counts of all lists. They are taken in a few at a time, so memory follows the distinct keys."""
    waiting, size, total = [], 0, 0

    def merged() -> tuple[np.ndarray, ...]:
        keys, *counts = (np.concatenate(column) for column in zip(*waiting, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], *(np.add.reduceat(c[order], first) for c in counts)

    for row in lists.itertuples():
        waiting.append((_expand_sorted(row.keys), _expand(row.counted), _expand(row.deleted)))
        size += len(waiting[-1][0])
        if size > 2 * total + 2_000_000:
            waiting = [merged()]
            size = total = len(waiting[0][0])
    return merged()


def _add_up(lists: pd.DataFrame) -> pd.DataFrame:
    """The sum of a block's lists in one row, with the chunks that they came from and the places of their keys in the sum."""
    keys, counted, deleted = _sums(lists)
    fields = {"shard": lists.shard.iloc[0], "block": lists.block.iloc[0], "keys": _squeeze_sorted(keys)}
    fields |= {"counted": _squeeze(counted), "deleted": _squeeze(deleted)}
    if "chunk" in lists:
        places = [_squeeze_sorted(np.searchsorted(keys, _expand_sorted(own))) for own in lists["keys"]]
        fields |= {"chunks": lists.chunk.tolist(), "places": places}
    return pd.DataFrame([fields])


def _shard_tables(blocks: DataFrame, n: int) -> DataFrame:
    """All counts of each shard in one row (shard, keys, counted, deleted): the sums of ``n`` blocks, then of blocks of blocks."""
    tables = blocks.drop("chunks", "places")
    while n > 1:
        n = -(-n // FAN_IN)
        tables = tables.withColumn("block", F.col("block") % n).groupBy("shard", "block")
        tables = stored(tables.applyInPandas(_add_up, "shard int, block long, keys binary, counted binary, deleted binary"))
    return tables.drop("block")


def _totals(groups: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each element the sum of ``n`` over its group."""
    _, at = np.unique(groups, return_inverse=True)
    return np.bincount(at, weights=n)[at]


def _levels(keys: np.ndarray, n: np.ndarray, width: int, lengths: range) -> np.ndarray:
    """For each context length the counts of every n-gram's end and of the context alone, from keys with ``width`` context bytes."""
    counts = []
    for k in lengths:
        context = keys >> 8 * (width - k + 1)
        counts.append((_totals(context << 8 | keys & 255, n), _totals(context, n)))
    return np.array(counts)


def _short(keys: np.ndarray) -> np.ndarray:
    """The n-grams that shards can't count alone: the last byte after one context byte less than chooses the shard."""
    return keys >> 8 * (CONTEXT + 2 - SHARD_CONTEXT) << 8 | keys & 255


def _short_counts(tables: DataFrame) -> pd.DataFrame:
    """Counts of the short n-grams. There are at most 2 ** 24, and some ten thousand in ordinary text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                short, at = np.unique(_short(_expand_sorted(row.keys)), return_inverse=True)
                sums = {name: np.bincount(at, _expand(getattr(row, name))).astype("i8") for name in ("counted", "deleted")}
                yield pd.DataFrame({"short": short, **sums})

    found = tables.mapInPandas(count, "short long, counted long, deleted long")
    sums = found.groupBy("short").agg(F.sum("counted").alias("counted"), F.sum("deleted").alias("deleted"))
    return sums.toPandas().sort_values("short")


def _all_levels(keys: np.ndarray, n: np.ndarray, short: np.ndarray, short_n: np.ndarray) -> np.ndarray:
    """Counts (context length, n-gram or context, key) of a shard's keys for all context lengths."""
    below = _levels(short, short_n, SHARD_CONTEXT - 1, range(SHARD_CONTEXT))
    own = _levels(keys, n, CONTEXT, range(SHARD_CONTEXT, CONTEXT + 1))
    return np.concatenate([below[:, :, np.searchsorted(short, _short(keys))], own])


def _mixture(counts: np.ndarray, weights: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """For each context length the bucket, the maximum-likelihood estimate and the mixture up to it."""
    buckets, estimates, mixed = [], [], [np.full(counts.shape[2], 1 / 256)]
    for k, (n, d) in enumerate(counts):
        buckets.append(np.where(d > 0, 1 + np.log2(np.maximum(d, 1)).astype(int), 0).clip(max=BUCKETS - 1))
        estimates.append(n / np.maximum(d, 1))
        weight = weights[k, buckets[k]]
        mixed.append(weight * estimates[k] + (1 - weight) * mixed[k])
    return buckets, estimates, mixed


def learn_weights(tables: DataFrame, short: pd.DataFrame) -> np.ndarray:
    """The weight of each context length and frequency bucket, from the n-grams of the deleted documents."""
    weights = np.full((CONTEXT + 1, BUCKETS), 0.5)
    weights[:, 0] = 0  # a context that was never seen
    short_keys, short_n = short.short.to_numpy(), short.counted.to_numpy()

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                deleted = _expand(row.deleted)
                counts = _all_levels(_expand_sorted(row.keys), _expand(row.counted), short_keys, short_n)[:, :, deleted > 0]
                yield pd.DataFrame({"mass": [_squeeze(deleted[deleted > 0])], "counts": [_squeeze(counts.astype("i8").ravel())]})

    deleted = stored(tables.mapInPandas(seen, "mass binary, counts binary"))
    for _ in range(EM_STEPS):

        def expect(batches: Iterator[pd.DataFrame], weights=weights) -> Iterator[pd.DataFrame]:
            taken, reached = np.zeros(weights.shape), np.zeros(weights.shape)
            for batch in batches:
                for row in batch.itertuples():
                    mass = _expand(row.mass).astype(float)
                    buckets, estimates, mixed = _mixture(_expand(row.counts).reshape(CONTEXT + 1, 2, -1), weights)
                    for k in reversed(range(CONTEXT + 1)):
                        share = weights[k, buckets[k]] * estimates[k] / mixed[k + 1]
                        reached[k] += np.bincount(buckets[k], mass, BUCKETS)
                        taken[k] += np.bincount(buckets[k], mass * share, BUCKETS)
                        mass = mass * (1 - share)
            k, bucket = np.nonzero(reached)
            yield pd.DataFrame({"k": k, "bucket": bucket, "taken": taken[k, bucket], "reached": reached[k, bucket]})

        sums = deleted.mapInPandas(expect, "k int, bucket int, taken double, reached double").groupBy("k", "bucket")
        weights = weights.copy()
        for row in sums.agg(F.sum("taken").alias("taken"), F.sum("reached").alias("reached")).collect():
            weights[row.k, row.bucket] = row.taken / row.reached if row.bucket else 0.0
    return weights


def _answers(block, values: np.ndarray) -> pd.DataFrame:
    """For each list of a block the values of its keys, in the same order."""
    found = [_squeeze(values[_expand_sorted(places)]) for places in block.places]
    return pd.DataFrame({"chunk": block.chunks, "shard": block.shard, "value": found})


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all texts by what the documents outside ``held_out`` teach.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens that the training texts have), train_tokens,
    base_score (add-one word frequencies) and score (the model), both as log10 of the text's probability. Null texts
    count as empty. Rows that repeat a doc_id are scored each; a null doc_id is passed over. One in twenty training
    documents is kept out of the n-gram counts until the mixture is learned.
    """
    limit_batches(docs.sparkSession)
    deleted = F.xxhash64("doc_id") % 20 == 0
    part = F.when(held_out, HELD_OUT).when(deleted, DELETED).otherwise(COUNTED)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), part.alias("part"))
    schema = "chunk long, rows binary, doc_ids binary, parts binary, sizes binary, text binary"
    chunks = stored(texts.where("doc_id is not null").mapInPandas(_pack, schema))
    n_blocks = max(1, -(-chunks.count() // BLOCK_CHUNKS))

    schema = "chunk long, shard int, keys binary, counted binary, deleted binary"
    lists = chunks.mapInPandas(_lists, schema).withColumn("block", F.pmod(F.xxhash64("chunk"), F.lit(n_blocks)))
    schema = "shard int, block long, keys binary, counted binary, deleted binary, chunks array<long>, places array<binary>"
    blocks = stored(lists.groupBy("shard", "block").applyInPandas(_add_up, schema))
    tables = _shard_tables(blocks, n_blocks)
    grams, words = tables.where(F.col("shard") < SHARDS), tables.where(F.col("shard") >= SHARDS)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = [_expand(row.counted) + _expand(row.deleted) for row in batch.itertuples()]
            yield pd.DataFrame({"tokens": [c.sum() for c in counts], "words": [np.count_nonzero(c) for c in counts]})

    sums = [F.coalesce(F.sum(name), F.lit(0)) for name in ("tokens", "words")]
    n_train, n_words = words.mapInPandas(sizes, "tokens long, words long").agg(*sums).first()

    short = _short_counts(grams)
    weights = learn_weights(grams, short)
    short_keys, short_n = short.short.to_numpy(), (short.counted + short.deleted).to_numpy()

    def values(row) -> np.ndarray:
        """The counts of a shard's words, or the rounded negative log10 probabilities of its n-grams."""
        n = _expand(row.counted) + _expand(row.deleted)
        if row.shard >= SHARDS:
            return n
        counts = _all_levels(_expand_sorted(row.keys), n, short_keys, short_n)
        return np.rint(-PRECISION * np.log10(_mixture(counts, weights)[2][-1])).astype("i8")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _answers(row, values(row))

    def estimate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame({"shard": [row.shard], "all_keys": [row.keys], "all_values": [_squeeze(values(row))]})

    def hand_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                at = np.searchsorted(_expand_sorted(row.all_keys), _expand_sorted(row.keys))
                yield _answers(row, _expand(row.all_values)[at])

    schema = "chunk long, shard int, value binary"
    if n_blocks == 1:  # the block's sums are those of the whole corpus
        answers = blocks.mapInPandas(answer, schema)
    else:
        valued = stored(tables.mapInPandas(estimate, "shard int, all_keys binary, all_values binary"))
        answers = blocks.drop("counted", "deleted").join(valued, "shard").mapInPandas(hand_on, schema)

    def score(packed: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        chunk = _Chunk(packed.iloc[0])
        n_docs, answers = len(chunk.rows), answers.sort_values("shard")

        def look_up(is_word: bool, wanted: np.ndarray) -> np.ndarray:
            at, keys = pd.factorize(wanted)
            order = np.lexsort((keys, _shards(keys, is_word)))
            values = np.empty(len(keys))
            values[order] = np.concatenate([_expand(v) for v in answers.value[(answers.shard >= SHARDS) == is_word]])
            return values[at]

        count = look_up(True, chunk.words)
        n_tokens = np.bincount(chunk.word_doc, minlength=n_docs)
        return pd.DataFrame(
            {
                "row": chunk.rows,
                "doc_id": chunk.doc_ids,
                "held_out": chunk.parts == HELD_OUT,
                "n_tokens": n_tokens,
                "n_known": np.bincount(chunk.word_doc, count > 0, n_docs).astype("i8"),
                "base_score": np.bincount(chunk.word_doc, np.log10(count + 1), n_docs)
                - n_tokens * np.log10(n_train + n_words + 1),
                "score": np.bincount(chunk.gram_doc, look_up(False, chunk.grams), n_docs) / -PRECISION,
            }
        )

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    pieces = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, schema)
    sums = {name: F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")}
    return (
        pieces.groupBy("row", "doc_id", "held_out")
        .agg(*sums.values())
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), "base_score", "score"
        )
    )
