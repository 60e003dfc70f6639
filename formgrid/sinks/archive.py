"""Archive ingested and duplicate uploads under ``<hash>/<file name>``.

Executors write each upload's bytes to the archive folder (any file system pyarrow can
open by URI), read the file back and compare its SHA-256 with the upload's hash. Equal
content with an equal name maps to one archive path, so writing it again is a no-op;
a file is first written under a temporary name in the same folder and then renamed,
so a lost task never leaves a half-written archive file under its final name.

Sources are not deleted here: removing objects from the landing bucket is left to the
bucket's own lifecycle rules, driven by the archive log this job returns (only
verified rows should be removed).
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions import content_hash, file_name
from formgrid.operators.joins import filter_by_keys
from formgrid.sources.bucket import UPLOAD_KEY, distinct_uploads

ARCHIVE_LOG_SCHEMA = (
    "source string, uploaded_at timestamp, archive_path string, hash string, verified boolean"
)


WRITE_ATTEMPTS = 3


def open_location(uri: str) -> tuple[pafs.FileSystem, str]:
    """The pyarrow file system and path of a Hadoop-style URI or a local path."""
    scheme, found, rest = uri.partition(":/")
    if found and scheme in ("s3a", "s3n"):
        uri = f"s3:/{rest}"
    elif found and scheme == "file":
        uri = f"file:///{rest.lstrip('/')}"
    return pafs.FileSystem.from_uri(uri)


def _sha256(filesystem: pafs.FileSystem, path: str) -> str | None:
    try:
        with filesystem.open_input_stream(path) as stream:
            digest = hashlib.sha256()
            while chunk := stream.read(1 << 20):
                digest.update(chunk)
            return digest.hexdigest()
    except (FileNotFoundError, OSError):
        return None


def _archiver(root: str):
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_location(root)
        for batch in batches:
            verified = []
            contents = batch.column("content")
            paths = batch.column("archive_path").to_pylist()
            hashes = batch.column("hash").to_pylist()
            for i, rel in enumerate(paths):
                target = f"{base.rstrip('/')}/{rel}"
                for _ in range(WRITE_ATTEMPTS):
                    if _sha256(filesystem, target) == hashes[i]:
                        break
                    folder = target.rsplit("/", 1)[0]
                    filesystem.create_dir(folder, recursive=True)
                    temporary = f"{target}.part-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temporary) as out:
                        out.write(contents[i].as_py() or b"")
                    filesystem.move(temporary, target)
                verified.append(_sha256(filesystem, target) == hashes[i])
            yield pa.RecordBatch.from_arrays(
                [batch.column("source"), batch.column("uploaded_at"), batch.column("archive_path"),
                 batch.column("hash"), pa.array(verified, pa.bool_())],
                names=["source", "uploaded_at", "archive_path", "hash", "verified"],
            )
    return archive


def archive_uploads(raw: DataFrame, plan: DataFrame, archive_root: str,
                    distinct: bool = False) -> DataFrame:
    """Copy planned uploads (source, uploaded_at, archive_path, hash) and verify them.

    Returns the archive log: one row per planned upload with ``verified`` telling that
    the archived bytes hash to the upload's hash. Runs eagerly.
    """
    keys = plan.withColumnRenamed("source", "object_key").select(*UPLOAD_KEY)
    chosen = filter_by_keys(raw if distinct else distinct_uploads(raw), keys, UPLOAD_KEY)
    digest = content_hash(F.col("content"))
    rows = chosen.select(
        F.col("object_key").alias("source"), "uploaded_at",
        F.concat_ws("/", digest, file_name(F.col("object_key"))).alias("archive_path"),
        digest.alias("hash"), "content",
    )
    return rows.mapInArrow(_archiver(archive_root), ARCHIVE_LOG_SCHEMA).checkpoint(eager=True)


# Tasks carry this module's archiver by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
