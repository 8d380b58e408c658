"""Writes web archives (WARC 1.1) and reads them back, damaged ones included.

Each record is a gzip member of its own, so a reader can start at any of them.
Pages with equal payloads are stored once: the page with the smallest key is a
``response``, the others are ``revisit`` records that refer to it.

The reader checks every record: the gzip checksum, the lengths, and the digests
of block and payload. Where a check fails it searches for the next place where a
gzip member or a version line begins a valid record, goes on from there, and
reports the bytes between as a gap.

Tasks write and open archive files themselves, through ``pyarrow.fs``, so the
folder can be any that it supports: a shared file system, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderflow.session import materialize, new_run_dir

FILE_BYTES = 64 << 20
MIN_SHARED_BYTES = 100
READ_BYTES = 1 << 18
MAX_HEADER_BYTES = 1 << 20
GZIP_MAGIC, VERSION = b"\x1f\x8b\x08", b"WARC/1."
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + re.escape(VERSION))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "file string, records bigint, bytes bigint"
READ = ("file string, offset bigint, length bigint, gap string, record_type string, record_key bigint, "
        "refers_to bigint, url string, payload_bytes bigint, payload_digest string, payload binary")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def encode_record(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the payload's length and digest, not the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{key}>", "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{_sha256(block)}",
                "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + pack.flush()


def _parse(data: bytes) -> Record:
    """The record that ``data`` consists of; ValueError if it isn't one, or is damaged."""
    if not data.startswith(VERSION):
        raise ValueError("no version line")
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found:
        raise ValueError("headers don't end")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    size = headers.get("content-length", "")
    if not size.isdecimal() or rest[int(size):] != b"\r\n\r\n":
        raise ValueError("length doesn't agree")
    block = rest[: int(size)]
    kind, _, digest = headers.get("warc-block-digest", "").partition(":")
    if kind == "sha256" and digest != _sha256(block):
        raise ValueError("block digest doesn't agree")
    return Record(headers, block)


def _gzip_member(file, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at ``at``; gives up early on what holds no record."""
    file.seek(at)
    unpack, parts, begun = zlib.decompressobj(31), [], b""
    while not unpack.eof:
        data = file.read(READ_BYTES)
        if not data:
            raise ValueError("member is cut short")
        parts.append(unpack.decompress(data))
        begun = begun if len(begun) >= len(VERSION) else begun + parts[-1][: len(VERSION)]
        if not (begun.startswith(VERSION) or VERSION.startswith(begun)):
            raise ValueError("no version line")
    return b"".join(parts), file.tell() - len(unpack.unused_data)


def _plain_record(file, at: int) -> tuple[bytes, int]:
    """Text and end of the uncompressed record at ``at``."""
    file.seek(at)
    head = b""
    while b"\r\n\r\n" not in head:
        data = file.read(READ_BYTES)
        if not data or len(head) > MAX_HEADER_BYTES:
            raise ValueError("headers don't end")
        head += data
    begin = head.index(b"\r\n\r\n") + 4
    size = re.search(rb"(?im)^content-length:\s*(\d{1,15})\s*$", head[:begin])
    if not size:
        raise ValueError("length doesn't agree")
    end = begin + int(size[1]) + 4
    if at + end > file.seek(0, 2):
        raise ValueError("length goes beyond the end of the file")
    file.seek(at + len(head))
    return (head + file.read(max(0, end - len(head))))[:end], at + end


def _next_start(file, at: int) -> int | None:
    """First place from ``at`` on where a gzip member or a version line may begin."""
    keep = len(VERSION) - 1
    file.seek(at)
    data = b""
    while new := file.read(READ_BYTES):
        at -= len(data)
        data += new
        if found := RECORD_START.search(data):
            return at + found.start()
        at += len(data)
        data = data[-keep:]
    return None


def scan(file) -> Iterator[tuple[int, int, Record | str]]:
    """Yield (offset, length, record) for valid records, (offset, length, reason) for gaps, in file order."""
    file.seek(0, 2)
    size, at, gap, why = file.tell(), 0, None, ""
    while at is not None and at < size:
        file.seek(at)
        read = _gzip_member if file.read(len(GZIP_MAGIC)) == GZIP_MAGIC else _plain_record
        try:
            data, end = read(file, at)
            record = _parse(data)
        except (ValueError, zlib.error) as error:
            gap, why = (at, str(error)) if gap is None else (gap, why)
            at = _next_start(file, at + 1)
            continue
        if gap is not None:
            yield gap, at - gap, why
            gap = None
        yield at, end - at, record
        at = end
    if gap is not None:
        yield gap, size - gap, why


def with_revisits(pages: DataFrame, key: str, url: str, text: str) -> DataFrame:
    """Return key, url, text, digest and refers_to (null for a response) of every page."""
    payload = F.coalesce(F.col(text), F.lit(""))
    digested = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("text"),
                            F.sha2(payload, 256).alias("digest"))
    # Only payloads that do repeat are kept, so that a table of distinct pages joins with next to nothing.
    shared = (digested.where(F.octet_length("text") >= MIN_SHARED_BYTES).groupBy(F.col("digest").alias("shared"))
              .agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first < last").drop("last"))
    return (digested.join(materialize(shared, "warc_shared"), F.col("digest") == F.col("shared"), "left")
            .select("key", "url", "text", "digest", F.when(F.col("first") < F.col("key"), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", text: str = "html",
                   date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record for every page below ``folder``; return the finished files (file, records, bytes).

    The payload is the text in UTF-8, empty for null. Payloads under
    ``MIN_SHARED_BYTES`` bytes are always stored in full. Rows that share the
    smallest key of a payload are all responses. An empty table gives no files.

    Only the files that are returned count: a task that was lost or ran twice
    may have left others, with names of their own, which no reader should open.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, count, name = None, 0, ""
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(encode_record(row["key"], row["url"], row["text"].encode("utf-8", "surrogatepass"),
                                        row["digest"], row["refers_to"], date))
                count += 1
                if out.tell() >= file_bytes:
                    done.append((name, count, out.tell()))
                    out.close()
                    out = None
        if out is not None:
            done.append((name, count, out.tell()))
            out.close()
        if done:
            names, counts, sizes = zip(*done, strict=True)
            yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{n}" for n in names], "records": counts, "bytes": sizes})

    return materialize(with_revisits(pages, key, url, text).mapInArrow(write, FILES), "warc_files")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in ``files`` (column file): a row for each record and each gap.

    Records have record_type, record_key, refers_to, url, and length and SHA-256
    of the full payload, also where it is stored elsewhere; ``payload`` is null for
    revisits, or if ``payloads`` is false. For gaps these are null and ``gap``
    says which check failed first.
    """
    def key_of(value: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", value or "")
        return int(found[1]) if found else None

    def rows(name: str) -> Iterator[dict]:
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(name)
        with store.open_input_file(path) as file:
            for offset, length, got in scan(file):
                row = {"file": name, "offset": offset, "length": length}
                if isinstance(got, str):
                    yield row | {"gap": got}
                    continue
                head, _, payload = got.block.partition(b"\r\n\r\n")
                kind = got.headers.get("warc-type")
                stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", head)
                digest = got.headers.get("warc-payload-digest", "").removeprefix("sha256:")
                if kind != "revisit":
                    if digest and digest != _sha256(payload):
                        yield row | {"gap": "payload digest doesn't agree"}
                        continue
                    digest, stated = _sha256(payload), None
                yield row | {
                    "record_type": kind, "record_key": key_of(got.headers.get("warc-record-id")),
                    "refers_to": key_of(got.headers.get("warc-refers-to")), "url": got.headers.get("warc-target-uri"),
                    "payload_bytes": int(stated[1]) if stated else len(payload), "payload_digest": digest,
                    "payload": payload if payloads and kind != "revisit" else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[t])
                            for n, t in (c.split() for c in READ.split(", "))])
        for batch in batches:
            for name in batch.column("file").to_pylist():
                held, size = [], 0
                for row in rows(name):
                    held.append(row)
                    size += 200 + len(row.get("payload") or b"")
                    if size >= READ_BYTES * 16:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return files.select("file").repartition(max(1, files.count())).mapInArrow(read, READ)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages, read the archives back, and tell how each page is stored; a damaged archive is an error."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    files = write_archives(pages, new_run_dir(spark, "warc"))
    damage = F.raise_error(F.format_string("%s is damaged at byte %d: %s", "file", "offset", "gap"))
    return read_archives(files, payloads=False).select(
        F.when(F.col("gap").isNull(), F.col("record_key")).otherwise(damage.cast("bigint")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
