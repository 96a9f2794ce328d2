"""Removal of long passages that occur more than once in a corpus, found by sorting suffixes.

A byte is repeated if it lies in a string of ``LENGTH`` bytes that also starts at another place. Whether such a string is
repeated shows in the sorted order of all suffixes: it then shares its first ``LENGTH`` bytes with a neighbour. Sorting a
suffix for every byte of a corpus would multiply its size, so the work narrows down first, without losing a match:

1. Every string of ``LENGTH`` bytes is represented by its seed, the piece of ``SEED`` bytes in it with the smallest hash.
   Equal strings have equal seeds, at the same distance from their start. Neighbouring strings mostly share a seed, so a
   text has a short list of runs of strings. A run whose seed occurs nowhere else has no repeated string.
2. A run whose whole text occurs again consists of repeated strings only; one copy of it stands for all from then on.
3. What remains are runs that differ somewhere near a common seed, at the edges of repeated passages. They are dealt out by
   seed, which keeps equal strings together, and every task sorts the suffixes of its seeds by multikey quicksort and
   compares neighbours. Seeds with very many different surroundings have their suffixes dealt out by sampled splitters on
   the leading bytes instead. Spark sorts those by leading bytes and a fingerprint of the whole string, and neighbours are
   compared within tasks and across their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import limit_batches, numbered, stored

LENGTH = 200
SEED = 64
#: Seeds with more different surroundings than this have their suffixes spread over many tasks.
CROWDED = 2000
#: Strings handled at once; bounds the memory for a very long text.
SEGMENT = 2_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def seed_runs(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of neighbouring strings with a common seed: arrays (seed hash, first start, number of starts)."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    span = 1
    while span < SEED:  # the hash of a piece is made from those of its halves
        hashes = _mix(hashes[:-span] * np.uint64(3) + hashes[span:])
        span *= 2
    # The smallest hash of each window, and the first place that has it, in one number.
    place = np.uint64(2**24 - 1)
    low = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    width, span = LENGTH - SEED + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    low = np.minimum(low[: len(low) - rest], low[rest:])
    start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    return hashes[(low[start] & place).astype(np.int64)], start, np.diff(np.append(start, len(low)))


def _segments(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cuts a text so that each string of ``LENGTH`` bytes lies whole in one segment."""
    for at in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
        yield at, data[at : at + SEGMENT + LENGTH - 1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (row, seed, body, start, strings): the runs of each text, ``body`` being the hash of a run's whole text."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[], [], [], [], []]
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
            for at, data in _segments((text.as_py() or "").encode()):
                seeds, starts, strings = seed_runs(data)
                view, ends = memoryview(data), starts + strings + LENGTH - 1
                bodies = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                found = (np.full(len(seeds), row), seeds.view(np.int64), np.array(bodies, np.uint64).view(np.int64))
                for column, values in zip(columns, (*found, at + starts, strings), strict=True):
                    column.append(values)
        if columns[0]:
            arrays = [pa.array(np.concatenate(c).astype(t)) for c, t in zip(columns, ("i8", "i8", "i8", "i4", "i4"), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["row", "seed", "body", "start", "strings"])


def tied_suffixes(text: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``LENGTH`` bytes with another one of their group.

    Multikey quicksort: the suffixes are sorted by eight bytes at a time, and only those still tied go on to the next.
    """
    words = np.zeros(max(len(text) - 7, 0), dtype=np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | text[k : k + len(words)]
    tied = np.arange(len(starts))
    for offset in range(0, LENGTH, 8):
        key = words[starts[tied] + offset]
        order = np.lexsort((key, group))
        key, group, tied = key[order], group[order], tied[order]
        new = np.ones(len(tied) + 1, dtype=bool)
        new[1:-1] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new[:-1])
        several = ~(new[:-1] & new[1:])
        group, tied = group[several], tied[several]
        if not len(tied):
            break
    return tied


def _strings(runs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each string of the given runs, the number of its run and its distance from the run's first string."""
    strings = runs.strings.to_numpy()
    run = np.repeat(np.arange(len(runs)), strings)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(strings) - strings, strings)


def _compare_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """The repeated strings of whole groups of runs with a common seed, as spans (row, start, strings)."""
    text = np.frombuffer(b"".join(runs.body_text), np.uint8)
    size = runs.body_text.str.len().to_numpy()
    run, step = _strings(runs)
    tied = tied_suffixes(text, (np.cumsum(size) - size)[run] + step, pd.factorize(runs.seed)[0][run])
    tied.sort()
    run, at = run[tied], runs.start.to_numpy()[run[tied]] + step[tied]
    fresh = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (at[1:] != at[:-1] + 1)])[: len(run)])
    strings = np.diff(np.append(fresh, len(run)))
    return pd.DataFrame({"row": runs.row.to_numpy()[run[fresh]], "start": at[fresh], "strings": strings})


def _compare_sorted_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_compare_runs`` for runs that arrive in order of their seeds, some groups at a time."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(int(runs.strings.sum()) for runs in held) > SEGMENT // 4:
            runs = pd.concat(held, ignore_index=True)
            open_group = runs.seed == runs.seed.iloc[-1]  # more of its runs may follow
            held = [runs[open_group]]
            if not open_group.all():
                yield _compare_runs(runs[~open_group])
    if held:
        yield _compare_runs(pd.concat(held, ignore_index=True))


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the given runs: its first eight bytes as a number, a fingerprint of the whole, and its place."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            runs = batch.iloc[at : at + 1000]
            run, step = _strings(runs)
            texts = runs.body_text.tolist()
            strings = [texts[i][k : k + LENGTH] for i, k in zip(run.tolist(), step.tolist(), strict=True)]
            prints = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), ">i8").reshape(-1, 2).astype("i8")
            lead = np.frombuffer(b"".join(x[:8] for x in strings), ">u8").astype("u8") ^ np.uint64(2**63)
            yield pd.DataFrame(
                {
                    "lead": lead.view("i8"),
                    "high": prints[:, 0],
                    "low": prints[:, 1],
                    "row": runs.row.to_numpy()[run],
                    "start": runs.start.to_numpy()[run] + step,
                }
            )


def _sorted_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of a task's sorted suffixes, those equal to a neighbour, and as ``border`` rows the first and the last one."""
    last = None
    for rows in batches:
        if not len(rows):
            continue
        if last is None:
            yield rows.iloc[:1].assign(border=True)
        else:
            rows = pd.concat([last, rows], ignore_index=True)
        key = rows[["lead", "high", "low"]].to_numpy()
        same = (key[1:] == key[:-1]).all(axis=1)
        tied = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        yield rows[tied].assign(border=False)
        last = rows.iloc[-1:]
    if last is not None:
        yield last.assign(border=True)


def _repeated_in_crowds(runs: DataFrame) -> DataFrame:
    """The repeated strings (row, start, strings) of runs whose seeds are too common for one task."""
    key = ["lead", "high", "low"]
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = runs.repartition(tasks).mapInPandas(_suffixes, "lead long, high long, low long, row long, start int")
    ordered = suffixes.repartitionByRange(*key, "row", "start").sortWithinPartitions(*key, "row", "start")
    found = stored(ordered.mapInPandas(_sorted_neighbours, T.StructType([*suffixes.schema, T.StructField("border", T.BooleanType())])))
    # Equal strings on both sides of a border are known by their equal border rows.
    border = found.where("border").drop("border").distinct()
    across = border.join(border.groupBy(*key).count().where("count > 1"), key, "left_semi")
    return found.where("not border").select("row", "start").union(across.select("row", "start")).withColumn(
        "strings", F.lit(1)
    )


def _bodies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each run of a document, with the run's text."""
    for batch in batches:
        rows = []
        for row, text, runs in zip(batch.row, batch.text, batch.runs, strict=True):
            data = text.encode() if len(runs) else b""
            for r in runs:
                body = data[r["start"] : r["start"] + r["strings"] + LENGTH - 1]
                rows.append((r["seed"], r["variants"], row, r["start"], r["strings"], body))
        yield pd.DataFrame(rows, columns=["seed", "variants", "row", "start", "strings", "body_text"])


def _without_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row, doc_id, text, spans in zip(batch.row, batch.doc_id, batch.text, batch.spans, strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            for span in spans:
                change[span["start"]] += 1
                change[span["start"] + span["strings"] + LENGTH - 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((row, doc_id, data[~gone].tobytes(), int(gone.sum()), n_spans))
        yield pd.DataFrame(rows, columns=["row", "doc_id", "kept", "n_removed", "n_spans"])


def cut_documents(docs: DataFrame) -> DataFrame:
    """The documents that hold repeated passages, without them: (row, doc_id, kept binary, n_removed, n_spans).

    ``n_removed`` counts bytes. Every copy of a passage goes, whether the copies lie in one document or in several; strings
    are judged on the given texts, not on what is left of them. A text that is null, empty or shorter than 200 bytes has
    none, and matches don't cross documents. Each row is a document of its own, also if it repeats a doc_id. To join the
    result to ``docs``, pass them with the column ``row`` that ``storage.numbered`` adds; without it they are numbered
    here. Rows with a null doc_id are passed over, and other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    if "row" not in docs.columns:
        docs = numbered(docs.select("doc_id", "text"))
    docs = docs.select("row", F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    runs = docs.mapInArrow(_runs, "row long, seed long, body long, start int, strings int")
    # The sides of the joins are written first, so that Spark can split a seed with very many runs among tasks.
    common = stored(runs.groupBy("seed").count().where("count > 1").select("seed"))
    shared = stored(runs.join(common, "seed"))

    place = F.struct("row", "start")
    bodies = stored(shared.groupBy("seed", "body").agg(F.count("*").alias("copies"), F.min(place).alias("first")))
    variants = stored(bodies.groupBy("seed").agg(F.count("*").alias("variants")))
    judged = stored(
        shared.join(bodies, ["seed", "body"])
        .join(variants, "seed")
        .select("*", (F.expr("variants > 1") & (F.col("first") == place)).alias("open"))
        .drop("body", "first")
    )
    open_run = F.when(F.col("open"), F.struct("seed", "variants", "start", "strings"))
    touched = stored(docs.join(judged.groupBy("row").agg(F.collect_list(open_run).alias("runs")), "row"))

    schema = "seed long, variants long, row long, start int, strings int, body_text binary"
    compared = stored(touched.mapInPandas(_bodies, schema))
    alone = compared.where(F.col("variants") <= CROWDED).repartitionByRange("seed").sortWithinPartitions("seed")
    spans = (
        judged.where("copies > 1")
        .select("row", "start", "strings")
        .union(alone.mapInPandas(_compare_sorted_runs, "row long, start int, strings int"))
        .union(_repeated_in_crowds(compared.where(F.col("variants") > CROWDED)))
    )
    by_document = spans.groupBy("row").agg(F.collect_list(F.struct("start", "strings")).alias("spans"))
    return (
        touched.select("row", "doc_id", "text")
        .join(by_document, "row")
        .mapInPandas(_without_spans, "row long, doc_id long, kept binary, n_removed long, n_spans long")
    )
