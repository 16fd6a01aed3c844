"""WARC archives: a deterministic sharded writer, and a reader.

Pages are sorted by page_id into shards of about equal size, and every shard becomes
archives that roll over at a compressed size. The same table gives the same files,
however it is partitioned. A task writes under temporary names; only the files of the
attempts that count are renamed and listed in the manifest, so lost or repeated tasks
leave nothing in the result.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.storage import stored

#: Payload that a shard, which one task writes, holds about.
SHARD_BYTES = 64_000_000
#: Compressed size at which an archive is closed and the next begun.
ROLL_BYTES = 32_000_000
#: Shorter payloads are always stored, as a reference would save nothing.
MIN_SHARED_BYTES = 100
#: The WARC-Date of all records: a rewrite keeps no clock time, so that files repeat exactly.
DATE = "2000-01-01T00:00:00Z"
MANIFEST = "name string, shard long, part int, records long, bytes long, sha256 string, written string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"file://{folder}" if folder.startswith("/") else re.sub("^file:/(?!/)", "file:///", folder))


def _place(starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at or before page_id; 0 for a null one."""
    if not starts:
        return F.lit(0).cast("long")
    edges = np.array(starts, np.int64)

    @F.pandas_udf("long")
    def place(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), "right"))

    return place(F.coalesce("page_id", F.lit(-(2**63))))


def _shard_starts(pages: DataFrame) -> list[int]:
    """Where shards after the first begin: consecutive ranges of page_id that hold about SHARD_BYTES each.

    Ranges that hold more are split between the ids that they really have, so that ids
    far from all others leave the shards of these as they are.
    """
    sizes = stored(pages.where("page_id is not null").select("page_id", F.octet_length("html").alias("size")), "page-sizes")
    edges: set[int] = set()
    while True:
        # A few rows per shard come back, whatever the number of pages.
        found = sizes.groupBy(_place(sorted(edges)).alias("range")).agg(F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.sum("size").alias("size"))
        ranges = sorted(found.collect(), key=lambda r: r.low)
        large = [r for r in ranges if r.size > SHARD_BYTES and r.low < r.high]
        if not large:
            break
        for r in large:
            width = r.high - r.low + 1
            n = min(4 * r.size // SHARD_BYTES + 2, width)
            edges.update(r.low + width * k // n for k in range(1, n))
    starts, filled = [], 0
    for r in ranges:
        if filled and filled + r.size > SHARD_BYTES:
            starts.append(r.low)
            filled = 0
        filled += r.size
    return starts


def _references(pages: DataFrame) -> DataFrame:
    """Of equal payloads, the rows that only refer to the one with the smallest page_id."""
    rows = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return rows.join(first.where("n > 1").drop("n"), "digest").where("refers_to < page_id")


def _member(kind: str, record_id: str, block: bytes, headers: list[tuple[str, str]]) -> bytes:
    """One WARC record as a gzip member of its own; digests and lengths are made anew."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {DATE}"]
    lines += [f"{name}: {value}" for name, value in headers]
    lines += [f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id: int, url: str | None, html: str, refers_to: dict[str, int]) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    # A header value is one line.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    headers = [("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha256:{digest}")]
    if digest in refers_to:
        headers += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{refers_to[digest]}>"),
        ]
        return _member("revisit", f"urn:page:{page_id}", http, headers)
    return _member("response", f"urn:page:{page_id}", http + payload, [*headers, ("Content-Type", "application/http; msgtype=response")])


class _Archives:
    """Writes the archives of one task; finished ones become manifest rows."""

    def __init__(self, folder: str):
        self.files, self.folder = _filesystem(folder)
        self.shard, self.out, self.rows = None, None, []

    def add(self, shard: int, record: bytes) -> None:
        if shard != self.shard or self.size >= ROLL_BYTES:
            self.close()
            self.part = self.part + 1 if shard == self.shard else 0
            self.shard, self.size, self.count, self.digest = shard, 0, 0, hashlib.sha256()
            self.name = f"pages-{shard:06d}-{self.part:05d}.warc.gz"
            self.written = f"{self.name}.{uuid4().hex}.tmp"
            self.out = self.files.open_output_stream(f"{self.folder}/{self.written}", compression=None)
            self._write(_member("warcinfo", f"urn:archive:{self.name}", b"format: WARC File Format 1.1\r\n", [("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")]))
        self._write(record)
        self.count += 1

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.digest.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.rows.append((self.name, self.shard, self.part, self.count, self.size, self.digest.hexdigest(), self.written))
            self.out = None

    def finished(self) -> pa.RecordBatch | None:
        rows, self.rows = self.rows, []
        kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        names = [c.split()[0] for c in MANIFEST.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names) if rows else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in ``folder``; return the manifest.

    ``folder`` must be new, exist, and be shared by all executors. A null html is an
    empty payload, a null url a made-up one. Rows of equal page_id follow each other.
    An empty table gives no archives.
    """
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    starts = _shard_starts(pages)
    shard = _place(starts).alias("shard")
    rows = pages.select(shard, "page_id", "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    # References travel with the pages, just before the page that needs them: pages move once.
    notes = _references(pages).select(shard, "page_id", F.lit("").alias("url"), F.lit(None).cast("string").alias("html"), "digest", "refers_to")
    ordered = rows.unionByName(notes).repartition(2 * len(starts) + 2, "shard").sortWithinPartitions("shard", "page_id", F.col("html").asc_nulls_first(), "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives, notes, noted = _Archives(folder), {}, None
        for batch in batches:
            for row in zip(*(batch.column(k) for k in range(6))):
                shard, page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                if page_id != noted:
                    notes, noted = {}, page_id
                if html is None:
                    notes[digest] = refers_to
                else:
                    archives.add(shard, _page_record(page_id, url, html, notes))
            if done := archives.finished():
                yield done
        archives.close()
        if done := archives.finished():
            yield done

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            for name, written in zip(batch.column("name").to_pylist(), batch.column("written").to_pylist()):
                # A repeated task finds some files renamed already.
                if files.get_file_info(f"{root}/{written}").type == fs.FileType.File:
                    files.move(f"{root}/{written}", f"{root}/{name}")
            yield batch

    written = stored(ordered.mapInArrow(write, MANIFEST), "archives-written")
    return stored(written.mapInArrow(publish, MANIFEST), "archives-manifest")


def _members(source: pa.NativeFile) -> Iterator[bytes]:
    """The records of an archive, one gzip member each."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def _parse(member: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = member.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
        raise ValueError(f"{headers['WARC-Record-ID']}: the block does not match its digest")
    return headers, block


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per page record of the archives, from what they hold, digests checked."""

    def number(urn: str | None) -> int | None:
        last = (urn or "").strip("<>").rpartition(":")[2]
        return int(last) if last.lstrip("-").isdigit() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as source:
                    for headers, block in map(_parse, _members(source)):
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                        if headers["WARC-Type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"{headers['WARC-Record-ID']}: the payload does not match its digest")
                        rows.append((number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], number(headers.get("WARC-Refers-To"))))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = [c.split()[0] for c in RECORDS.split(", ")]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # By number, as Spark would merge a list of short names into one task.
    return manifest.select("name").repartition(max(manifest.count(), 1)).mapInArrow(read, RECORDS)
