"""Web archives: WARC 1.1 files written and read by all executors.

Pages are sorted by id and cut into shards at exact ranks, not at sampled ones, so the same
table always gives the same files. Each record is a gzip member of its own, and a file ends
once its compressed size passes a limit.
Headers and digests are made anew from the page. Of pages with equal payloads, the one
with the smallest id is stored in full and the others refer to it.

A file is written under a temporary name, renamed when complete, and counts only once
the manifest lists it; the manifest is a Spark table written last. A repeated task
writes the same bytes under the same names.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.llm.rows import settle
from formgrid.operators.ids import assign_ids
from formgrid.sinks.archive import open_location

FILE_BYTES = 256 << 20
# Payload that one task writes, as an average.
SHARD_BYTES = 64 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, url string, record_type string, payload_bytes long, "
           "payload_digest string, refers_to long, payload string")


def base32(sha1: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def record_name(page_id: int | None, digest: str, copy: int = 0) -> str:
    """A record's URI; holds the page's id, which a reader gets back from it."""
    return f"<urn:x-page:{'' if page_id is None else page_id}:{digest}:{copy}>"


def page_of(name: str | None) -> int | None:
    number = name.split(":")[2] if name else ""
    return int(number) if number else None


def member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record, compressed on its own."""
    block_digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    lines = [*headers, ("WARC-Block-Digest", f"sha1:{block_digest}"),
             ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page: dict, first: int | None, copy: int, date: str) -> bytes:
    """A response, or a revisit where ``copy`` or ``first`` tells of an earlier payload."""
    payload = (page["payload"] or "").encode()
    digest = base32(page["digest"])
    name = record_name(page["page_id"], digest, copy)
    url = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]|") if page["url"] else name[1:-1]
    revisit = copy > 0 or page["page_id"] != first
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name),
               ("WARC-Date", date), ("WARC-Target-URI", url),
               ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http;msgtype=response")]
    if revisit:
        headers += [("WARC-Refers-To", record_name(first, digest)), ("WARC-Profile", PROFILE)]
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    return member(headers, http if revisit else http + payload)


def shard_borders(pages: DataFrame, shard_bytes: int) -> np.ndarray:
    """The page ids at which new shards begin; the same for equal tables."""
    count, size = pages.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("html")), F.lit(0))).first()
    per_shard = max(1, count * shard_bytes // max(size, 1))
    if per_shard >= count:
        return np.zeros(0, np.int64)
    ranked = assign_ids(pages.select("page_id"), ["page_id"], 0, "rank")
    rows = ranked.where((F.col("rank") % per_shard == 0) & F.col("page_id").isNotNull()).select("page_id").distinct()
    return np.sort(np.array([r.page_id for r in rows.collect()], np.int64))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
                   file_bytes: int = FILE_BYTES, least_payload: int = 0,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write page_id, url and html as WARC files; returns the manifest (file, records, bytes).

    A null html is an empty payload. Payloads below ``least_payload`` bytes are always
    stored in full. Of repeated page ids with equal payloads, one record is the response.
    A null id is never referred to unless all pages with that payload have none.
    """
    payload = F.coalesce("html", F.lit(""))
    narrow = settle(pages.where(F.octet_length(payload) >= least_payload)
                    .select("page_id", F.sha1(payload.cast("binary")).alias("digest")))
    shared = settle(narrow.groupBy("digest").agg(F.count("*").alias("pages"),
                                                 F.min("page_id").alias("first"))
                    .where("pages > 1").drop("pages"))
    # A note about each shared payload sorts just before its pages; html moves only once.
    notes = narrow.join(shared, "digest").distinct().select(
        "page_id", "digest", F.lit(0).alias("kind"), "first", F.lit(None).cast("string")
        .alias("url"), F.lit(None).cast("string").alias("payload"))
    records = notes.unionByName(pages.select(
        "page_id", F.sha1(payload.cast("binary")).alias("digest"), F.lit(1).alias("kind"),
        F.lit(None).cast("long").alias("first"), "url", payload.alias("payload")))
    order = ["page_id", "digest"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_location(folder)
        files.create_dir(root, recursive=True)
        shard, done, out = TaskContext.get().partitionId(), [], None
        here, first, copy, noted = None, None, 0, False

        def close() -> None:
            out.close()
            files.move(draft, f"{root}/{name}")
            done.append((name, records, size))

        for batch in batches:
            for i in range(len(batch)):
                page = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                key = page["page_id"], page["digest"]
                if key != here:
                    here, first, copy, noted = key, page["page_id"], 0, False
                if page["kind"] == 0:
                    first, noted = page["first"], True
                    continue
                if out is None or size >= file_bytes:
                    if out is not None:
                        close()
                    name = f"pages-{shard:05d}-{len(done):05d}.warc.gz"
                    draft = f"{root}/{name}.{uuid.uuid4().hex}"
                    out, records, size = files.open_output_stream(draft, compression=None), 0, 0
                    info = member([("WARC-Type", "warcinfo"), ("WARC-Filename", name),
                                   ("WARC-Record-ID", f"<urn:x-file:{name}>"),
                                   ("WARC-Date", date), ("Content-Type", "application/warc-fields")],
                                  b"format: WARC File Format 1.1\r\n")
                    size += out.write(info) or len(info)
                record = page_record(page, first, copy, date)
                out.write(record)
                records, size, copy = records + 1, size + len(record), copy + noted
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], t) for i, t in
             enumerate((pa.string(), pa.int64(), pa.int64()))], names=["file", "records", "bytes"])

    borders = shard_borders(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, page_id.to_numpy(np.int64), side="right").astype(np.int32))

    manifest = f"{folder}/manifest"
    lowest = F.coalesce("page_id", F.lit(-(1 << 63)))
    (records.repartitionById(len(borders) + 1, shard_of(lowest)).sortWithinPartitions(*order, "kind", "url")
     .mapInArrow(write, "file string, records long, bytes long").write.parquet(manifest))
    return pages.sparkSession.read.parquet(manifest)


def parse_record(data: bytes) -> dict | None:
    """A page's record from its decompressed bytes; None for a warcinfo record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    if headers["WARC-Type"] == "warcinfo":
        return None
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    full = headers["WARC-Type"] == "response"
    if full and (len(payload) != length or base32(hashlib.sha1(payload).hexdigest()) != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {"page_id": page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"], "payload_bytes": length,
            "payload_digest": digest, "refers_to": page_of(headers.get("WARC-Refers-To")),
            "payload": payload.decode() if full else None}


def read_members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The gzip members of a file, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while chunk := stream.read(1 << 20):
        while chunk:
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the archive ends within a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All page records of the files that the manifest lists, payloads checked by digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_location(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()),
                            ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                            ("payload", pa.string())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    for data in read_members(stream):
                        row = parse_record(data)
                        rows += [row] if row else []
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    listed = spark.read.parquet(f"{folder}/manifest").select("file")
    # A given number of partitions is not merged, though the names alone are tiny.
    return listed.repartition(max(1, listed.count()), "file").mapInArrow(read, RECORDS)
