"""WARC archives written and read as streams, with payloads as rows of a chunked record table.

Writing tasks put gzipped archives (one member per record) into a shared folder and report them in a manifest, so
files of failed or repeated attempts are never read.  Reading yields one row per record and chunk number, each with
the SHA-1 of the payload so far; no record's payload is ever held whole.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.texts import table
from gustline.session import new_run_dir, shared_uri

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
SHORTEST_REVISITED = 1000
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MANIFEST = "path string, records long"
CHUNKS = "record_id long, record_type string, refers_to long, chunk long, data binary, payload_bytes long, payload_digest string, last boolean"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI."""
    return (fs.LocalFileSystem(), uri.removeprefix("file:")) if uri.startswith("file:") else fs.FileSystem.from_uri(uri)


def record_name(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def record_head(row: dict, payload: memoryview, digest: str, written_at: str) -> bytes:
    """WARC and HTTP headers of one record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_name(row['record_id'])}",
        f"WARC-Date: {written_at}",
        *([f"WARC-Target-URI: {quote(row['uri'], safe=';/?:@&=+$,#%~')}"] if row["uri"] else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {record_name(row['refers_to'])}", f"WARC-Profile: {PROFILE}"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else len(payload))}",
    ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Writes (record_id, uri, payload, refers_to) rows as WARC files below ``folder``; returns the manifest table.

    A row with ``refers_to`` becomes a revisit of that record.  Null payloads are empty, null ids and URIs are left
    blank.  Archives are closed at a size limit, so reading them splits into even tasks.
    """
    folder = shared_uri(records.sparkSession, folder)
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root)
        stream, name, count, done = None, "", 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in ("record_id", "uri", "refers_to")}
                cell = batch.column("payload")[i]
                payload = memoryview(cell.as_buffer() or b"") if cell.is_valid else memoryview(b"")
                if stream is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = system.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                with gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=4, mtime=0) as member:
                    member.write(record_head(row, payload, digest, written_at))
                    for start in range(0, len(payload) if row["refers_to"] is None else 0, CHUNK_BYTES):
                        member.write(payload[start : start + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                count += 1
                if stream.tell() >= ARCHIVE_BYTES:
                    stream.close()
                    done.append((name, count))
                    stream = None
        if stream is not None:
            stream.close()
            done.append((name, count))
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], ["path", "records"])

    columns = records.select("record_id", "uri", F.col("payload").cast("binary").alias("payload"), "refers_to")
    manifest = f"{folder}/manifest"
    columns.mapInArrow(write, MANIFEST).write.parquet(manifest)
    return records.sparkSession.read.schema(MANIFEST).parquet(manifest)


def headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, by lower-case name."""
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def number_in(name: str | None) -> int | None:
    match = re.fullmatch(r"<urn:record:(-?\d+)>", name or "")
    return int(match[1]) if match else None


def record_chunks(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Chunk rows of every record of an archive; a payload that does not match its digest is an error."""
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = headers(stream)
        length = int(head["content-length"])
        before = stream.tell()
        stream.readline()
        http = headers(stream)
        left = length - (stream.tell() - before)
        record = number_in(head.get("warc-record-id")), head["warc-type"], number_in(head.get("warc-refers-to"))
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        if record[1] == "revisit":
            yield *record, 0, b"", int(http["content-length"]), base64.b32decode(stated).hex(), True
            continue
        digest, total, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or left:
            data = stream.read(min(chunk_bytes, left))
            if left and not data:
                raise EOFError(f"record {record[0]} ends early")
            digest.update(data)
            total, left = total + len(data), left - len(data)
            if not left and base64.b32encode(digest.digest()).decode() != stated:
                raise ValueError(f"record {record[0]} does not match its digest")
            yield *record, chunk, data, total, digest.hexdigest(), not left
            chunk += 1


def read_archives(manifest: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in a manifest.

    One row per record and chunk, with the bytes and lower-case hex SHA-1 of the payload up to that chunk; the row
    marked ``last`` describes the full payload.  A revisit has one empty chunk that carries the figures of the
    payload it stands for.  Without data, the chunks are digested and dropped.
    """
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    schema = pa.schema(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]))
    folder = shared_uri(manifest.sparkSession, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with system.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream):
                        if not with_data:
                            if not row[-1]:
                                continue
                            row = (*row[:4], None, *row[5:])
                        rows.append(row)
                        held += len(row[4] or b"")
                        if held >= 8 * CHUNK_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    archives = max(manifest.count(), 1)
    return manifest.select("path").repartition(archives).mapInArrow(read, CHUNKS)


def with_revisits(records: DataFrame, shortest: int = SHORTEST_REVISITED) -> DataFrame:
    """Adds ``refers_to``: of records with equal payloads of at least ``shortest`` bytes, the largest id; null for it.

    Only ids and digests are grouped, with partial maxima first, so a payload shared by many records does not gather
    its copies in one task.  Rows that repeat the largest id all count as that record.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    keyed = records.withColumn("digest", F.sha1(payload))
    ids = keyed.where(F.length(payload) >= shortest).select("record_id", "digest")
    latest = ids.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = ids.join(latest, "digest").where("record_id < refers_to").select("record_id", "digest", "refers_to").distinct()
    return keyed.join(revisits, ["record_id", "digest"], "left").drop("digest")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page and reads the archives back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    The payload is the page's HTML in UTF-8, empty for null.  Archives stay in a new folder below the session's
    checkpoint folder.
    """
    folder = new_run_dir(spark, "page_archive")
    pages = table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    manifest = write_archives(with_revisits(pages), folder)
    return read_archives(manifest, folder, with_data=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
