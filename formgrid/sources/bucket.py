"""Landed uploads: the bucket as a table, or any folder of files read as bytes.

An upload is identified by its object key and upload time. The event table may repeat
an upload event verbatim; such copies are removed without ever shuffling file contents:
only keys and a scan-position id move through the shuffle, and the few surplus copies
are dropped by a broadcast anti-join whose size is checked first.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions import content_hash, energy_type, extension, file_name, route

UPLOAD_KEY = ["object_key", "uploaded_at"]

# Above this many surplus copies the anti-join is no longer broadcast (8 bytes each).
MAX_BROADCAST_COPIES = 4_000_000


def read_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Upload events from a Parquet table with object_key, uploaded_by, uploaded_at,
    size_bytes and content."""
    return spark.read.parquet(path)


def folder_events(files: DataFrame, root: str) -> DataFrame:
    """Upload events from rows of Spark's binary file source (batch or stream).

    The path below ``root`` becomes the object key and the modification time the
    upload time. binaryFile reports fully qualified, URL-encoded paths; the key is the
    decoded text after the root folder's own name.
    """
    folder = root.rstrip("/").rsplit("/", 1)[-1] + "/"
    decoded = F.url_decode(F.col("path"))
    key = F.substring(decoded, F.instr(decoded, folder) + len(folder), 1 << 30)
    return files.select(
        key.alias("object_key"),
        F.lit(None).cast("string").alias("uploaded_by"),
        F.col("modificationTime").alias("uploaded_at"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def scan_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (any Hadoop file system URI) as an upload event.

    Spark's binary file source skips empty files and names starting with '_' or '.',
    and reads files up to 2 GiB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return folder_events(files, root)


def with_names(uploads: DataFrame) -> DataFrame:
    """Add file_name, extension, energy and route derived from the object key."""
    return (
        uploads.withColumn("file_name", file_name(F.col("object_key")))
        .withColumn("extension", extension(F.col("file_name")))
        .withColumn("energy", energy_type(F.col("file_name")))
        .withColumn("route", route(F.col("extension")))
    )


def upload_index(raw: DataFrame) -> DataFrame:
    """Distinct uploads without their bytes: keys, account, size, hash and names.

    The hash is computed where the bytes are read, so only narrow rows are shuffled to
    remove repeated events.
    """
    narrow = raw.select(
        "object_key",
        "uploaded_by",
        "uploaded_at",
        F.length("content").cast("long").alias("size_bytes"),
        content_hash(F.col("content")).alias("hash"),
    ).dropDuplicates(UPLOAD_KEY)
    return with_names(narrow)


_SHUFFLE = re.compile(r"(?<!Broadcast)Exchange ")


def _has_shuffle(df: DataFrame) -> bool:
    """True when rows reach ``df`` through a shuffle (a broadcast leaves rows in place)."""
    return bool(_SHUFFLE.search(df._jdf.queryExecution().executedPlan().toString()))


def _with_row_id(raw: DataFrame) -> DataFrame:
    """Add ``_rid``, which names the same row whenever ``raw`` is computed again.

    Rows of a Parquet scan are named by file and position in it. The rows of a stream's
    micro-batch, whose partitions are fixed, are numbered.
    """
    try:
        return raw.withColumn("_rid", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return raw.withColumn("_rid", F.struct(F.monotonically_increasing_id()))


def distinct_uploads(raw: DataFrame, max_broadcast_copies: int = MAX_BROADCAST_COPIES) -> DataFrame:
    """Distinct upload events with their content, without shuffling the content.

    Each event is named by its place in the input (inputs that went through a shuffle
    are deduplicated by a plain shuffle instead). Keys and ids alone are grouped to find surplus copies; when
    their number is within ``max_broadcast_copies`` they are broadcast and anti-joined
    map-side, otherwise the events are deduplicated by a regular shuffle.
    """
    if _has_shuffle(raw):
        # Row positions after a shuffle can change between evaluations; only a scan's
        # positions are stable enough to identify rows.
        return raw.dropDuplicates(UPLOAD_KEY)
    tagged = _with_row_id(raw)
    keys = tagged.select(*UPLOAD_KEY, "_rid")
    repeated = (
        keys.groupBy(*UPLOAD_KEY)
        .agg(F.min("_rid").alias("_keep"), F.count(F.lit(1)).alias("_events"))
        .where(F.col("_events") > 1)
    )
    surplus = (
        keys.join(repeated, UPLOAD_KEY)
        .where(F.col("_rid") != F.col("_keep"))
        .select("_rid")
    )
    copies = surplus.count()
    if copies == 0:
        return tagged.drop("_rid")
    if copies <= max_broadcast_copies:
        return tagged.join(F.broadcast(surplus), "_rid", "left_anti").drop("_rid")
    return raw.dropDuplicates(UPLOAD_KEY)
