"""WARC archives of web pages with a two-level capture index.

Tasks write compressed archive files into one shared folder and report where each record begins. These captures are sorted
by URL key (the host reversed, so that a site's pages stay together) and cut into compressed index blocks. A sparse
directory holds the first and last key of every block. To find a page, the directory leads to the block, a binary search
in the block to the record, and only the block and the record are read.

A page whose payload equals that of an earlier one is stored as a revisit record that refers to it. A file written by a
task that failed or was lost is in no index, so it does no harm.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import shared_folder, stored

#: Captures in an index block.
BLOCK_CAPTURES = 3000
#: A task begins a new archive file beyond this size.
FILE_BYTES = 1_000_000_000
#: Shorter payloads are stored again rather than referred to.
REVISIT_BYTES = 100


@dataclass(frozen=True)
class Archive:
    """A folder with archive and index files, and the directory of its index blocks."""

    folder: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``http://www.shop.example/a?b`` becomes ``example,shop,www)/a?b``. Null gives an empty key."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    place = f":{port}" if port not in (None, 80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{place}){parts.path or '/'}{query}"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own. With ``refers_to`` it is a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        payload = b""
    fields["Content-Length"] = str(len(http) + len(payload))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(head.encode() + http + payload + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    """The page_id, url, type, refers_to, payload and its size and digest of a compressed record.

    A revisit's payload is None; its size and digest are those of the payload it stands for. Raises ``ValueError`` if a
    payload doesn't match its digest.
    """
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    number = {name: int(fields[name][10:-1]) for name in ("WARC-Record-ID", "WARC-Refers-To") if name in fields}
    return {
        "page_id": number["WARC-Record-ID"],
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number.get("WARC-Refers-To"),
        "payload": payload if response else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
    }


def _open_new(folder: str, kind: str) -> tuple[str, object]:
    files, path = fs.FileSystem.from_uri(folder)
    name = f"{kind}-{uuid.uuid4().hex}.gz"
    files.create_dir(path, recursive=True)
    return name, files.open_output_stream(f"{path}/{name}", compression=None)


def _reader(folder: str, name: str):
    files, path = fs.FileSystem.from_uri(folder)
    return files.open_input_file(f"{path}/{name}")


def write_archive(pages: DataFrame) -> Archive:
    """Archive the rows (page_id, url, html) in the cluster's shared folder.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal payloads of at least 100 bytes, the one
    with the smallest page_id holds the payload and the others revisit it. Rows with a null page_id are passed over;
    rows that repeat a page_id each get a record. Other columns are ignored.
    """
    folder = shared_folder(pages.sparkSession)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    pages = pages.where("page_id is not null")
    same = pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
    # As text, since pandas turns whole numbers beside nulls into floats, which can't hold all of them.
    first = same.agg(F.min("page_id").cast("string").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, offset = None, None, 0
        for batch in batches:
            captures = []
            for page in batch.itertuples():
                if file is None or offset > FILE_BYTES:
                    if file is not None:
                        file.close()
                    (name, file), offset = _open_new(folder, "archive"), 0
                refers_to = None if pd.isna(page.first) or int(page.first) == page.page_id else int(page.first)
                data = record(page.page_id, page.url, page.html.encode(), page.digest, refers_to, date)
                file.write(data)
                captures.append((url_key(page.url), page.page_id, name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(captures, columns=["key", "page_id", "file", "offset", "length"])
        if file is not None:
            file.close()

    captures = pages.join(first, "digest", "left").mapInPandas(
        write, "key string, page_id long, file string, offset long, length long"
    )
    ordered = stored(captures).repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file, offset = None, None, 0
        for batch in batches:
            if not len(batch):
                continue
            if file is None:
                name, file = _open_new(folder, "index")
            blocks = []
            for at in range(0, len(batch), BLOCK_CAPTURES):
                rows = batch.iloc[at : at + BLOCK_CAPTURES]
                data = zlib.compress(json.dumps(rows.to_numpy().tolist()).encode())
                file.write(data)
                blocks.append((rows.key.iloc[0], rows.key.iloc[-1], name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "offset", "length"])
        if file is not None:
            file.close()

    schema = "first_key string, last_key string, file string, offset long, length long"
    return Archive(folder, stored(ordered.mapInPandas(write_blocks, schema)))


def _captures(folder: str, block) -> list[list]:
    """The captures (key, page_id, file, offset, length) of an index block, in order."""
    with _reader(folder, block.file) as file:
        return json.loads(zlib.decompress(file.read_at(block.length, block.offset)))


def find_page(archive: Archive, url: str) -> list[dict]:
    """All records of a URL, revisits included. Reads the blocks that may hold it and its records only."""
    key, found = url_key(url), []
    for block in archive.directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).toLocalIterator():
        captures = _captures(archive.folder, block)
        at = bisect.bisect_left(captures, key, key=lambda c: c[0])
        while at < len(captures) and captures[at][0] == key:
            _, _, name, offset, length = captures[at]
            with _reader(archive.folder, name) as file:
                found.append(parse_record(file.read_at(length, offset)))
            at += 1
    return found


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record of an archive, found through its index: page_id, url, record_type, refers_to and the payload's data."""
    folder = archive.folder

    def list_captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                yield pd.DataFrame(_captures(folder, block), columns=["key", "page_id", "file", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                records = []
                for name, captures in batch.iloc[at : at + 1000].groupby("file", sort=False):
                    with _reader(folder, name) as file:
                        records += [parse_record(file.read_at(c.length, c.offset)) for c in captures.itertuples()]
                refers_to = pd.array([r.pop("refers_to") for r in records], dtype="Int64")
                yield pd.DataFrame(records).assign(refers_to=refers_to)

    captures = archive.directory.mapInPandas(
        list_captures, "key string, page_id long, file string, offset long, length long"
    )
    return (
        captures.repartitionByRange("file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInPandas(
            read,
            "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
            "payload_digest string",
        )
    )
