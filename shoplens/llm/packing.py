"""Best-fit packing of tokenised documents into training sequences of a fixed capacity.

What decides a packing is how many pieces there are of each length, and there are at most as many lengths as tokens in a
sequence. So the packing is planned on these counts, whatever the size of the corpus, and each piece then looks up its
place by its length and its rank among the pieces of that length:

* pieces over a third of the capacity can share a sequence at most two by two; from the longest down, each is matched
  with the longest other one that still fits beside it;
* shorter pieces, again from the longest down, go into the smallest gap that takes them; new sequences open only when no
  gap is left.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shoplens.llm.storage import limit_batches, stored

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=1)
def _encoding(rank_file: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


#: White space so long that tiktoken's way of splitting runs out of stack somewhere beyond it.
LONG_GAP = re.compile(r"\s{10000}")


def _encoder(rank_file: str) -> Callable[[str], list[int]]:
    """The token ids of a text as the tokenizers library gives them.

    tiktoken makes the same ids several times faster, but knows no special tokens and fails on very long white space.
    Texts that have any of these go to the tokenizers library itself.
    """
    encoding = _encoding(rank_file)
    tokenizer = Tokenizer.from_file(os.path.splitext(rank_file)[0] + ".json")
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]

    def encode(text: str) -> list[int]:
        if any(token in text for token in special) or LONG_GAP.search(text):
            return tokenizer.encode(text, add_special_tokens=False).ids
        return encoding.encode_ordinary(text)

    return encode


def token_pieces(
    docs: DataFrame, rank_file: str, capacity: int = 2048, end_token: int = 0, token_bytes: int = 4
) -> DataFrame:
    """The token ids of every document and an end token, in pieces of at most ``capacity`` ids.

    Returns (doc_id, piece int, start long, length int, tokens binary): ``tokens`` holds the ids as little-endian unsigned
    numbers of ``token_bytes`` bytes each; two are enough for vocabularies of up to 65,536 tokens. Longer documents are cut into full pieces after a first one that may be shorter. A null text is an
    empty one, which has just the end token; repeated rows give repeated pieces. ``rank_file`` is a tiktoken rank file
    that every executor can open, with the same vocabulary for the tokenizers library beside it in a .json file. Special
    tokens that a text spells out are read as such.
    """

    limit_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(rank_file)
        for batch in batches:
            ids, out = batch.column("doc_id").to_pylist(), defaultdict(list)
            for doc_id, text in zip(ids, batch.column("text"), strict=True):
                tokens = np.array([*encode(text.as_py() or ""), end_token], dtype=f"<u{token_bytes}")
                start = 0
                while start < len(tokens):
                    length = min(capacity, (len(tokens) - start - 1) % capacity + 1)
                    out["doc_id"].append(doc_id)
                    out["start"].append(start)
                    out["length"].append(length)
                    out["piece"].append((start + capacity - 1) // capacity)
                    out["tokens"].append(tokens[start : start + length].tobytes())
                    start += length
            if ids:
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(out["doc_id"], pa.int64()),
                        "piece": pa.array(out["piece"], pa.int32()),
                        "start": pa.array(out["start"], pa.int64()),
                        "length": pa.array(out["length"], pa.int32()),
                        "tokens": pa.array(out["tokens"], pa.binary()),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length int, tokens binary"
    )


def plan_packing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, given how many there are.

    A row (length, first, sequence, offset, per_sequence) says: from rank ``first`` on, pieces of this length go into
    the sequences from ``sequence`` on, ``per_sequence`` side by side in each, from ``offset`` on. The rows are few
    whatever the counts: matching uses up a length with each row, every shorter length splits at most two groups of equal
    sequences, and a group's gap at least halves whenever it takes a piece. That makes fewer than
    ``4 * capacity * log2(capacity)`` rows.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    placed = {length: 0 for length in left}
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap -> groups of sequences (first, number)
    rows, opened = [], 0

    def put(length: int, sequence: int, gap: int, per_sequence: int, n: int) -> None:
        rows.append((length, placed[length], sequence, capacity - gap, per_sequence))
        placed[length] += n
        left[length] -= n

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for a in large:
        while left[a]:
            fits = (b for b in large if b <= min(a, capacity - a) and left[b] - (a == b) > 0)
            b = next(fits, None)
            if b is None:
                n = left[a]
                put(a, opened, capacity, 1, n)
            elif b == a:
                n = left[a] // 2
                put(a, opened, capacity, 2, 2 * n)
            else:
                n = min(left[a], left[b])
                put(a, opened, capacity, 1, n)
                put(b, opened, capacity - a, 1, n)
            gaps[capacity - a - (b or 0)].append((opened, n))
            opened += n

    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        for gap in range(length, capacity + 1):
            each = gap // length
            while left[length] and (gaps[gap] or gap == capacity):
                if gap == capacity:
                    first, n = opened, -(-left[length] // each)
                    opened += n
                else:
                    first, n = gaps[gap].pop()
                full = min(n, left[length] // each)
                if full:
                    put(length, first, gap, each, full * each)
                    gaps[gap - each * length].append((first, full))
                if full < n and left[length]:
                    rest = left[length]
                    put(length, first + full, gap, rest, rest)
                    gaps[gap - rest * length].append((first + full, 1))
                    full += 1
                if full < n:
                    gaps[gap].append((first + full, n - full))
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset", "per_sequence"], dtype="int64")


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the place of each piece in the packed sequences, to rows with a ``length``.

    The pieces of a sequence fill it from offset 0 without gaps. Rows whose length is null or not between 1 and
    ``capacity`` are returned with a null place. Columns named sequence_id, offset, task or rank are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "task", "rank")
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    numbered = stored(pieces.withColumns({"task": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}))

    # A piece's rank among all of its length: those of earlier tasks, and those before it in its own task.
    own = Window.partitionBy("length", "task").orderBy("rank")
    by_task = numbered.where(fits).groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = {length: rows for length, rows in plan_packing(counts, capacity).groupby("length")}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = rows.assign(sequence_id=0, offset=0)
            for length, group in rows.groupby("length"):
                steps, rank = plan[length], group["rank"].to_numpy()
                step = steps.iloc[np.searchsorted(steps["first"].to_numpy(), rank, side="right") - 1]
                within = rank - step["first"].to_numpy()
                per = step.per_sequence.to_numpy()
                out.loc[group.index, "sequence_id"] = step.sequence.to_numpy() + within // per
                out.loc[group.index, "offset"] = step.offset.to_numpy() + within % per * length
            yield out.drop(columns="rank")

    schema = T.StructType([*pieces.schema, *(T.StructField(name, T.LongType()) for name in ("sequence_id", "offset"))])
    ranked = numbered.where(fits).withColumn("rank", F.row_number().over(own) - 1).join(ranks, ["length", "task"])
    placed = ranked.select(*pieces.columns, (F.col("rank") + F.col("before")).alias("rank")).mapInPandas(place, schema)
    return placed.unionByName(numbered.where(~fits).drop("task", "rank"), allowMissingColumns=True)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, tokens), from pieces that carry their ``tokens``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "tokens")))
    joined = F.aggregate(parts, F.lit(b""), lambda whole, part: F.concat(whole, part.tokens))
    return packed.where("sequence_id is not null").groupBy("sequence_id").agg(joined.alias("tokens"))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE ranks in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
