"""Replay-safe stored tables for jobs that merge one batch at a time.

A table is a folder of batch outputs plus a commit log (itself a small Parquet table):

* ``<path>/v=<batch_id>/`` holds what batch ``batch_id`` wrote;
* ``<path>/_log/`` holds one row per (batch_id, part) once that batch is committed, and whether the part has rows.

A batch writes its folder first (overwriting only its own folder, never one being read) and
appends its log rows last, so readers see either none or all of it. A batch id already in the
log is skipped, which makes retried and replayed batches apply exactly once.

Rows may be split into parts by a column, such as dates; readers can ask for some parts and then open nothing else.
Two layouts: ``partitions`` - each batch rewrites whole parts and the table is the newest committed copy of every part;
``append`` - the table is the union of all committed batches.

A table has one writer at a time. An object reads the log once and then keeps it up to date with its own commits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WHOLE = "__all__"
_LOG = "batch_id bigint, part string, filled boolean"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, part_col: str | None = None, layout: str = "partitions"):
        if layout not in ("partitions", "append"):
            raise ValueError(f"unknown layout {layout!r}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part_col = part_col
        self.layout = layout
        self._entries: list[tuple[int, str | None, bool]] | None = None

    def _log(self) -> list[tuple[int, str | None, bool]]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema(_LOG).parquet(f"{self.path}/_log").collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
                rows = []
            self._entries = [(r.batch_id, r.part, r.filled) for r in rows]
        return self._entries

    def committed(self) -> set[int]:
        return {b for b, _, _ in self._log()}

    def _versions(self, before: int | None) -> list[tuple[int, str]]:
        """(batch, part) of everything that the table consists of."""
        log = [(b, p, filled) for b, p, filled in self._log() if p is not None and (before is None or b < before)]
        if self.layout == "append":
            return sorted((b, p) for b, p, filled in log if filled)
        latest: dict[str, tuple[int, bool]] = {}
        for b, p, filled in log:
            latest[p] = max(latest.get(p, (-1, True)), (b, filled))
        return sorted((b, p) for p, (b, filled) in latest.items() if filled)

    def parts(self, before: int | None = None) -> list[str]:
        """The values of the part column that the table has rows for."""
        return sorted({p for _, p in self._versions(before)} - {_WHOLE})

    def batch_parts(self, batch_id: int) -> list[str]:
        """The parts that one committed batch wrote to."""
        return sorted(p for b, p, filled in self._log() if b == batch_id and filled)

    def _read(self, versions: list[tuple[int, str]]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/v={b}" + ("" if p == _WHOLE else f"/_part={p}") for b, p in versions]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, before: int | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """The table as committed; with ``before``, as it stood before that batch; with ``parts``, only those."""
        wanted = None if parts is None else set(parts)
        return self._read([(b, p) for b, p in self._versions(before) if wanted is None or p in wanted])

    def read_batch(self, batch_id: int) -> DataFrame:
        """What one committed batch wrote."""
        return self._read([(batch_id, p) for p in self.batch_parts(batch_id)])

    def commit(self, batch_id: int, rows: DataFrame, replaced: list[str] | None = None) -> bool:
        """Store ``rows`` as batch ``batch_id``; returns False when that batch was already committed.

        In the ``partitions`` layout ``rows`` must hold the complete new content of every part it touches. Parts named in
        ``replaced`` that get no rows are empty from then on.
        """
        if batch_id in self.committed():
            return False
        out = f"{self.path}/v={batch_id}"
        rows = rows.select(*[F.col(c) for c in self.spark.createDataFrame([], self.schema).columns])
        if self.part_col is not None:
            # Rebalancing gives a large part several tasks and files, and small ones a shared task.
            staged = rows.withColumn("_part", F.col(self.part_col).cast("string")).hint("rebalance", "_part")
            staged.write.mode("overwrite").partitionBy("_part").parquet(out)
            # The touched parts are the folders just written.
            files = self.spark.read.schema(self.schema).parquet(out).inputFiles()
            parts = sorted({unquote(found[1]) for file in files if (found := re.search("/_part=([^/]+)/", file))})
        else:
            rows.write.mode("overwrite").parquet(out)
            parts = [_WHOLE]
        entries = [(batch_id, p, True) for p in parts] + [(batch_id, p, False) for p in set(replaced or ()) - set(parts)]
        entries = entries or [(batch_id, None, False)]
        # Literals, unlike rows handed over from Python, need no Python process to write them.
        rows = F.inline(F.array(*[F.struct(*map(F.lit, entry)) for entry in entries]))
        self.spark.range(1).select(rows).toDF("batch_id", "part", "filled").selectExpr(
            "cast(batch_id as bigint) as batch_id", "cast(part as string) as part", "filled"
        ).write.mode("append").parquet(f"{self.path}/_log")
        self._log().extend(entries)
        return True
