"""Web archives with revisit records: each large payload is stored once, other pages refer to it.

Record headers (page, digest, size) are shuffled by payload digest to find the record that
keeps each payload. Pages then get that decision by their own key, so a payload that a
third of all pages share doesn't gather anywhere. Archives are written by the tasks straight to the
shared folder, one gzip member per record. Reading resolves revisits back to their responses.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlekeep.llm.common import landed, sliced, table
from candlekeep.session import new_run_dir

SHARED_FROM = 1000
ARCHIVE_BYTES = 64 << 20
ARCHIVED_AT = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "page_id long, record_type string, record_id string, refers_to_record string, payload_bytes long, payload_digest string"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record_id(page_id: int | None, digest: str) -> str:
    """The same page and payload always get the same record id."""
    return uuid.uuid5(uuid.NAMESPACE_URL, f"page:{page_id}:{digest}").urn


def to_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to `original`'s response."""
    block = HTTP_HEAD if original is not None else HTTP_HEAD + payload
    header = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{record_id(page_id, digest)}>",
        "WARC-Date": ARCHIVED_AT,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        header["X-Page-ID"] = str(page_id)
    if original is not None:
        header |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{record_id(original, digest)}>"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def originals(headers: DataFrame, shared_from: int = SHARED_FROM) -> DataFrame:
    """(page_id, digest, original) for pages whose payload another page keeps: the one with the largest page_id.

    Payloads under `shared_from` bytes aren't worth a reference.
    """
    large = headers.where((F.col("size") >= shared_from) & F.col("page_id").isNotNull())
    keeper = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return large.join(keeper, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write `pages` (page_id, url, html) to archives in `folder`; returns their paths.

    A null html is an empty payload. Rows without page_id are responses of their own. Each attempt
    of a task writes files under new names, and only those of attempts that count are returned.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    headers = hashed.select("page_id", "digest", F.octet_length("payload").alias("size"))
    decided = hashed.join(originals(headers), ["page_id", "digest"], "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        paths, out, written = [], None, 0
        for batch in sliced(batches, "payload"):
            for row in batch.to_pylist():
                if out is None or written >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    paths.append(f"{folder}/{name}")
                    out, written = store.open_output_stream(f"{root}/{name}", compression=None), 0
                member = gzip.compress(to_record(**{k: row[k] for k in ("page_id", "url", "payload", "digest", "original")}), 6, mtime=0)
                out.write(member)
                written += len(member)
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], names=["path"])

    return landed(decided.mapInArrow(write, "path string"), "warc_files")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            header = {}
            while line := lines.readline().strip():
                name, _, value = line.decode().partition(":")
                header[name] = value.strip()
            yield header, lines.read(int(header["Content-Length"]))
            lines.read(4)


def read_archives(paths: DataFrame) -> DataFrame:
    """One row per record of the archives at `paths`. Digests are computed anew from the payloads that are there."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("path").to_pylist()):
            store, at = open_folder(path)
            rows = []
            with store.open_input_stream(at, compression=None) as stream:
                for header, block in records(stream):
                    payload = block.partition(b"\r\n\r\n")[2]
                    response = header["WARC-Type"] == "response"
                    page = header.get("X-Page-ID")
                    rows.append((
                        None if page is None else int(page), header["WARC-Type"], header["WARC-Record-ID"],
                        header.get("WARC-Refers-To"), len(payload) if response else None,
                        hashlib.sha1(payload).hexdigest() if response else header["WARC-Payload-Digest"].removeprefix("sha1:"),
                    ))
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()]
            names = [c.split()[0] for c in RECORD.split(", ")]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    files = max(1, paths.count())
    return paths.repartition(min(files, 10_000)).mapInArrow(read, RECORD)


def resolve_revisits(found: DataFrame) -> DataFrame:
    """Give revisits the size of the payload they refer to, and the page that keeps it as refers_to."""
    kept = found.where("record_type = 'response'").groupBy("record_id").agg(
        F.max("page_id").alias("refers_to"), F.max("payload_bytes").alias("kept_bytes")
    )
    return found.join(kept.withColumnRenamed("record_id", "refers_to_record"), "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "kept_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page of the folder, read the archives back and resolve the revisits."""
    paths = write_archives(table(spark, folder, "pages"), new_run_dir(spark, "archives"))
    return resolve_revisits(landed(read_archives(paths), "warc_records"))
