"""Web archives with an index of byte ranges."""

from __future__ import annotations

import gzip
import posixpath
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from math import ceil
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardy.llm.store import shared_dir, stored

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_BYTES, READ_BYTES, GAP_BYTES, RANGE_BYTES = 1 << 30, 8 << 20, 64 << 10, 16 << 20


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    body = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse(member: bytes) -> tuple:
    """The fields of ``RECORDS`` from one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    kind, said = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload), digest(payload)) != (size, said):
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"),
            size, said, payload if kind == "response" else None)


def write_archives(pages: DataFrame, revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row to archives in the shared folder and return their index.

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest id is
    stored; the others revisit it.  The index has ``offset`` and ``length`` of each
    record in its ``file``.  It names only files of tasks that succeeded, so a task
    that runs twice leaves no record twice.  Null html is an empty payload; rows
    with equal ids get a record each; rows with a null id revisit others, but none them.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("hash"))
    # Only payloads that occur more than once; Spark broadcasts them if they are few.
    firsts = stored(rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("hash").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
        .select("hash", "first"), "repeated-payloads")
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    folder, date = shared_dir(pages.sparkSession, "archives"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1], recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            found = []
            for page_id, url, html, first in zip(*batch.columns):
                if out is None or offset >= FILE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                page_id, url, html, first = page_id.as_py(), url.as_py(), html.as_py(), first.as_py()
                data = record(page_id, url, html, first, date)
                out.write(data)
                found.append((page_id, url, digest(html), "response" if first is None else "revisit",
                              posixpath.join(folder, name), offset, len(data)))
                offset += len(data)
            yield _batch(found, [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()])
        if out:
            out.close()

    return stored(rows.join(firsts, "hash", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
                  .mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, most_tasks: int = 20_000) -> DataFrame:
    """Read the records that ``index`` (all of an index, or a selection) names.

    Records close to each other in a file are read at once.  A response's payload is
    checked against its digest; a revisit has the size and digest of the payload it
    refers to, and null as its own.  Byte ranges are dealt over ``most_tasks`` tasks at most.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            start = 0
            while start < len(rows):
                name, first, length = rows[start]
                end, last = start + 1, first + length
                while (end < len(rows) and rows[end][0] == name and rows[end][1] - last <= GAP_BYTES
                       and rows[end][1] + rows[end][2] - first <= READ_BYTES):
                    last = max(last, rows[end][1] + rows[end][2])
                    end += 1
                store, path = FileSystem.from_uri(name)
                with store.open_input_file(path) as file:
                    data = file.read_at(last - first, first)
                yield _batch([parse(data[at - first:at - first + size]) for _, at, size in rows[start:end]],
                             [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()])
                start = end

    # A fixed number of tasks: Spark would join them by the size of the index.
    tasks = min(most_tasks, 2 * ceil((index.agg(F.sum("length")).first()[0] or 1) / RANGE_BYTES))
    part = F.floor(F.col("offset") / RANGE_BYTES)
    return index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions(
        "file", "offset").mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      names=[str(i) for i in range(len(types))])
