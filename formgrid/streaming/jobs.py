"""Ingest and processing as Structured Streaming queries.

* ``start_ingest_stream`` reads the bucket's upload events as a file stream and runs
  ``plans.pipeline.run_ingest`` on every micro-batch through ``foreachBatch``.
  Progress lives in the query's checkpoint: after a stop, the restarted query resumes
  with the first batch not committed. Each batch is written under the id
  ``<run name>-<batch number>``; a replayed batch finds its own commit (or its own
  partial rows) and adds nothing. Upload events already ingested by an earlier batch
  (copies that arrive again) are dropped before ingesting, by key.
* ``start_process_stream`` reads ledger rows as a stream and processes, per
  micro-batch, all files the committed ledger still has in ``Processing``.
* ``start_ingest_stream(..., then_process=True)`` runs both steps in every
  micro-batch of one query, processing exactly the files that batch registered.

Every few batches, a snapshot of the store's state spares later batches from reading all
earlier ones (``sinks.store``).

Triggers: ``processingTime`` of at least 10 seconds, or ``availableNow`` to work off
what is there and stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formgrid.operators.joins import filter_by_keys
from formgrid.operators.reshape import DEFAULT_YEAR
from formgrid.plans.pipeline import ledger_state, run_ingest, run_process
from formgrid.sinks.store import Store
from formgrid.sources.bucket import UPLOAD_KEY, distinct_uploads, folder_events

MIN_INTERVAL = "10 seconds"
Source = DataFrame | Callable[[], DataFrame]
# The fixed row layout of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file as a
    glob that matches only that file (the source lists folders or globs)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        folder, name = path.rstrip("/").rsplit("/", 1)
        return f"{folder}/{name[:-1]}[{name[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema of what is there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def read_folder_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Files landing under ``root`` (any Hadoop file system URI) as a stream of upload
    events. A path is picked up once; a new upload to a path already seen is found by a
    batch ingest of the folder (``sources.bucket.scan_folder``), which deduplicates by
    content."""
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return folder_events(reader.load(root), root)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _new_events(batch: DataFrame, store: Store) -> DataFrame:
    seen = store.read("outcomes").select(*UPLOAD_KEY)
    return filter_by_keys(batch, seen, UPLOAD_KEY, how="left_anti")


def start_ingest_stream(spark: SparkSession, bucket_path: str, store: Store, seed_ledger: DataFrame,
                        seed_documents: DataFrame, checkpoint: str, run_name: str = "ingest",
                        available_now: bool = True, interval: str = MIN_INTERVAL,
                        archive_root: str | None = None, max_files: int | None = None,
                        then_process: bool = False, landing_folder: bool = False) -> StreamingQuery:
    """Start the ingest stream over the upload events under ``bucket_path``.

    ``bucket_path`` holds Parquet upload events, or with ``landing_folder`` the landed
    files themselves.
    """

    def ingest_batch(batch: DataFrame, batch_number: int) -> None:
        batch_id = f"{run_name}-{batch_number}"
        # Copies are removed while the batch is still a plain scan (positions are
        # stable), then uploads already ingested by earlier batches are dropped by key.
        events = distinct_uploads(batch)
        if not store.is_committed(batch_id):
            events = _new_events(events, store)
        run_ingest(batch.sparkSession, events, store, batch_id, seed_ledger, seed_documents,
                   archive_root, distinct=True)
        registered = store.read_batch("ledger", batch_id).select("file_id")
        if then_process and registered.limit(1).count():
            run_process(batch.sparkSession, store, f"{batch_id}-process", seed_ledger,
                        seed_documents, files=registered)
        store.snapshot()

    source = (read_folder_stream(spark, bucket_path, max_files) if landing_folder
              else read_stream(spark, bucket_path, max_files))
    writer = (
        source.writeStream.foreachBatch(ingest_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{run_name}-ingest")
    )
    return _trigger(writer, available_now, interval).start()


def start_process_stream(spark: SparkSession, ledger_path: str, store: Store, seed_ledger: Source,
                         seed_documents: Source, checkpoint: str, run_name: str = "process",
                         available_now: bool = True, interval: str = MIN_INTERVAL,
                         max_files: int | None = None,
                         year: str | None = DEFAULT_YEAR) -> StreamingQuery:
    """Process pending files whenever ledger rows arrive under ``ledger_path``.

    ``seed_ledger`` and ``seed_documents`` are DataFrames or, for tables that grow while
    the stream runs, functions that read them anew for each micro-batch. Every batch
    takes all files still pending, so one that was not visible when its row arrived is
    processed by the next; a restarted stream first works off what is pending. A file's
    documents must be staged before its ledger row lands.
    """

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        batch_id = f"{run_name}-{batch_number}"
        process_all(batch.sparkSession, batch_id)
        store.snapshot()

    def process_all(session: SparkSession, batch_id: str) -> None:
        ledger = seed_ledger() if callable(seed_ledger) else seed_ledger
        documents = seed_documents() if callable(seed_documents) else seed_documents
        pending = ledger_state(store, ledger).where(F.col("file_events") == "Processing")
        if pending.limit(1).count():
            run_process(session, store, batch_id, ledger, documents, year=year)

    if store.read("process_status").limit(1).count():
        process_all(spark, f"{run_name}-resumed-{uuid.uuid4().hex}")

    writer = (
        read_stream(spark, ledger_path, max_files)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .queryName(f"{run_name}-process")
    )
    return _trigger(writer, available_now, interval).start()


def stream_outcomes(store: Store) -> DataFrame:
    """Committed ingest outcomes: one row per upload (object_key, uploaded_at, hash, outcome)."""
    return store.read("outcomes").select("object_key", "uploaded_at", "hash", "outcome")


def stream_status(store: Store) -> DataFrame:
    """Committed processing results: one row per processed file."""
    return store.read("process_status").select(
        "file_id", "status", "bil_rows", "wechsel_rows", "tariff_rows"
    )
