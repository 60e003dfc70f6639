"""The stateful jobs: ingest uploads into a store, then process pending files.

``run_ingest`` and ``run_process`` each write one batch to a ``sinks.store.Store``.
The store starts from an existing ledger and staging store (the ``file_registry`` and
``staged_sheets`` tables); everything a batch adds is appended under its batch id and
becomes visible when the batch commits. A batch that is run again with the same id
either does nothing (already committed) or replaces its own partial rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions import route
from formgrid.operators import reshape as R
from formgrid.operators.joins import filter_by_keys
from formgrid.plans import ingest as I
from formgrid.plans import process as P
from formgrid.sinks.archive import archive_uploads
from formgrid.sinks.store import Store
from formgrid.sinks.tables import append_table, metrics_frame
from formgrid.sources.bucket import UPLOAD_KEY
from formgrid.sources.ledger import LEDGER_COLUMNS, current_ledger

LOG = logging.getLogger("formgrid")


def ledger_state(store: Store, seed_ledger: DataFrame) -> DataFrame:
    """Current ledger: the seed ledger plus committed registrations, latest status wins."""
    registered = store.read("ledger").select(*LEDGER_COLUMNS)
    events = store.read("events").select("file_id", "file_events", "seq")
    return current_ledger(seed_ledger.select(*LEDGER_COLUMNS).unionByName(registered), events)


def staging_state(store: Store, seed_documents: DataFrame) -> DataFrame:
    """All staged documents: the seed staging store plus committed batches."""
    cols = ["staging_id", "file_id", "sheet_name", "time_created", "json_data"]
    return seed_documents.select(*cols).unionByName(store.read("staged").select(*cols))


def _claimed(store: Store, ledger: DataFrame) -> DataFrame:
    """Hashes that make an upload a duplicate: processed content, and content this
    store registered itself and has not seen fail."""
    own = store.read("ledger").select("file_id", "hash").join(
        ledger.select("file_id", "file_events"), "file_id"
    ).where(F.col("file_events") != "Failed")
    success = ledger.where(F.col("file_events") == "Success")
    hashes = success.select("hash").unionByName(own.select("hash")).distinct()
    return hashes.withColumn("file_events", F.lit("Success"))


def known_contents(store: Store) -> DataFrame:
    """Contents that committed batches judged: hash, route and why it is rejected, if it is."""
    judged = store.read("outcomes").where(F.col("size_bytes") > 0)
    return judged.select("hash", route(F.col("extension")).alias("route"), "reason").where(
        F.col("route") != "skip").distinct()


def known_sheets(store: Store) -> DataFrame:
    """The sheet reports of committed batches by content."""
    hashes = store.read("outcomes").select("object_key", "uploaded_at", "hash")
    return store.read("sheet_report").join(hashes, UPLOAD_KEY).select(
        "hash", "sheet_index", "sheet_name", "status", "cells", "reason")


def run_ingest(spark: SparkSession, raw: DataFrame, store: Store, batch_id: str,
               seed_ledger: DataFrame, seed_documents: DataFrame,
               archive_root: str | None = None, distinct: bool = False) -> DataFrame:
    """Ingest one batch of upload events; returns the batch's outcomes.

    ``distinct`` says the events are already free of repeated copies.

    Steps, each written under ``batch_id``: outcomes with new file ids (reused when the
    batch is replayed), staged documents, ledger registrations, ``Success`` events for
    staged CSV files, rejects, then the commit marker. Archiving runs after the commit.
    """
    if store.is_committed(batch_id):
        if archive_root is not None and store.read_batch("archive_log", batch_id).limit(1).count() == 0:
            # Committed, but stopped before archiving finished: archiving is idempotent.
            archive_batch(raw, store, batch_id, archive_root, distinct)
        return store.read_batch("outcomes", batch_id).drop("batch_id")
    ledger = ledger_state(store, seed_ledger)
    planned = store.read_batch("outcomes", batch_id)
    uploads = I.prepared_uploads(raw, distinct)
    index = uploads.select(*I.CARRY).checkpoint(eager=True)
    known, claimed = known_contents(store), _claimed(store, ledger)
    new = filter_by_keys(uploads, I.uploads_to_decode(index, known, claimed), UPLOAD_KEY)
    books = I.decoded_workbooks(new).checkpoint(eager=True)
    tables = I.decoded_csvs(new).checkpoint(eager=True)
    if planned.limit(1).count() == 0:
        contents = known.unionByName(I.content_reasons(books, tables).select("hash", "route", "reason"))
        decided = I.outcomes(I.judged_uploads(index, contents), claimed).checkpoint(eager=True)
        ids = I.registrations(decided, ledger).select("object_key", "uploaded_at", "file_id")
        store.write("outcomes", decided.join(ids, ["object_key", "uploaded_at"], "left"), batch_id)
        planned = store.read_batch("outcomes", batch_id)

    ingested = planned.where(F.col("outcome") == "ingested")
    sheets = I.sheet_report(books, ("hash",)).unionByName(known_sheets(store))
    report = I.report_by_upload(sheets, index)
    tables_out = {
        "ledger": ingested.withColumn("file_events", F.lit("Processing")),
        "events": ingested.where(F.col("extension") == "csv").select(
            "file_id", F.lit("Success").alias("file_events"), F.lit(store.next_seq()).alias("seq")
        ),
        "rejects": I.rejects(planned).withColumn("sheet_name", F.lit(None).cast("string")).unionByName(
            I.rejected_sheets(report)),
        "sheet_report": report,
    }
    first_id = ingested.agg(F.min("file_id")).first()[0]
    if first_id is not None:
        tables_out["staged"] = _staged_documents(store, seed_documents, books, tables, planned, first_id)
    store.write_all(tables_out, batch_id)
    store.commit(batch_id, "ingest")
    report_ingest(store, batch_id)
    if archive_root is not None:
        archive_batch(raw, store, batch_id, archive_root, distinct)
    return store.read_batch("outcomes", batch_id).drop("batch_id")


def _staged_documents(store: Store, seed_documents: DataFrame, books: DataFrame, tables: DataFrame,
                      planned: DataFrame, first_id: int) -> DataFrame:
    """Documents of the batch's ingested files, with staging ids after the existing ones.

    A file's documents get ids ``base + rank * sheets + sheet index``, where
    ``sheets`` is the most that a workbook of the batch has and the rank follows from the
    file's consecutive ledger id, so a replay assigns the same ids.
    """
    ingested = planned.where(F.col("outcome") == "ingested")
    base = staging_state(store, seed_documents).agg(F.max("staging_id")).first()[0] or 0
    keys = ingested.select("object_key", "uploaded_at", "file_id")
    created = F.current_timestamp()
    sheets = I.sheet_documents(I.ingested_only(books, planned)).join(keys, ["object_key", "uploaded_at"])
    csvs = I.csv_documents(I.ingested_only(tables, planned)).join(keys, ["object_key", "uploaded_at"])
    per_file = (books.agg(F.max(F.array_max("sheets.sheet_index"))).first()[0] or 0) + 1
    rank = F.col("file_id") - F.lit(first_id)
    return sheets.select(
        (F.lit(base + 1) + rank * per_file + F.col("sheet_index")).alias("staging_id"),
        "file_id", "sheet_name", created.alias("time_created"), "json_data",
    ).unionByName(csvs.select(
        (F.lit(base + 1) + rank * per_file).alias("staging_id"),
        "file_id", F.lit(None).cast("string").alias("sheet_name"),
        created.alias("time_created"), "json_data",
    ))


def archive_batch(raw: DataFrame, store: Store, batch_id: str, archive_root: str,
                  distinct: bool = False) -> None:
    """Copy a committed batch's ingested and duplicate uploads to the archive and log it."""
    plan = I.archive_plan(store.read_batch("outcomes", batch_id))
    store.write("archive_log", archive_uploads(raw, plan, archive_root, distinct), batch_id)


def run_process(spark: SparkSession, store: Store, batch_id: str, seed_ledger: DataFrame,
                seed_documents: DataFrame, failing: Iterable[int] = (),
                files: DataFrame | None = None, year: str | None = R.DEFAULT_YEAR) -> DataFrame:
    """Process the pending files (all, or those in ``files``) as one batch.

    The pending file list is saved first and reused by a replay; facts of failed files
    never reach a target; status events and the per-file status are written last,
    followed by the commit marker. ``year`` is the reporting year of the monthly facts.
    Returns the batch's per-file status.
    """
    if store.is_committed(batch_id):
        return store.read_batch("process_status", batch_id).drop("batch_id")
    ledger = ledger_state(store, seed_ledger)
    planned = store.read_batch("process_plans", batch_id)
    if planned.limit(1).count() == 0:
        pending = P.pending_ledger(ledger).select("file_id")
        if files is not None:
            pending = pending.join(files.select("file_id").distinct(), "file_id", "left_semi")
        store.write("process_plans", pending, batch_id)
        planned = store.read_batch("process_plans", batch_id)
    # Files that another batch committed since the plan was made are not repeated.
    batch_ledger = P.pending_ledger(ledger).join(planned.select("file_id"), "file_id", "left_semi")
    forms = P.parsed_forms(P.pending_documents(staging_state(store, seed_documents), batch_ledger), batch_ledger)
    failed = P.failed_files(forms, failing).checkpoint(eager=True)
    balance, switching, tariff = P.facts(forms.join(failed, "file_id", "left_anti"), year)
    store.write_all({
        "mm_bil": balance.select("staging_id", *R.FACT_COLUMNS),
        "mm_wechsel": switching.select("staging_id", *R.FACT_COLUMNS),
        "mengen_nv_blindstrom": tariff.select("staging_id", *R.TARIFF_COLUMNS),
    }, batch_id)
    written = {t: store.read_batch(t, batch_id) for t in FACT_TABLES}
    status = P.file_status(batch_ledger, failed, written["mm_bil"], written["mm_wechsel"],
                           written["mengen_nv_blindstrom"]).checkpoint(eager=True)
    seq = store.next_seq()
    store.write_all({
        "events": status.select("file_id", F.col("status").alias("file_events"), F.lit(seq).alias("seq")),
        "process_status": status,
    }, batch_id)
    store.commit(batch_id, "process")
    report_process(store, batch_id)
    return store.read_batch("process_status", batch_id).drop("batch_id")


FACT_TABLES = ("mm_bil", "mm_wechsel", "mengen_nv_blindstrom")


def publish_facts(store: Store, batch_id: str, format: str = "jdbc",
                  options: dict[str, str] | None = None, folder: str | None = None) -> DataFrame:
    """Append a committed batch's facts to tables of the same names outside the store.

    With ``jdbc``, ``options`` holds the connection (url, user, driver, ...); the tables
    may exist with generated keys of their own. File formats write below ``folder``. A
    table that was loaded before is left out when the batch is published again; one
    whose load was cut short can keep part of its rows, as ``append_table`` says.
    Returns target_table and row_count of every load.
    """
    if not store.is_committed(batch_id):
        raise ValueError(f"batch {batch_id} is not committed")
    for table in FACT_TABLES:
        marker = f"{batch_id}-{table}"
        if store.read_batch("publications", marker).limit(1).count():
            continue
        rows = store.read_batch(table, batch_id).drop("batch_id", "staging_id")
        target = None if folder is None else f"{folder}/{table}"
        given = {"dbtable": table, **(options or {})} if format == "jdbc" else options
        store.write("publications", metrics_frame(rows, append_table(rows, target, table, format, given)), marker)
    loads = store.read_all("publications")
    return loads.where(F.col("batch_id").isin([f"{batch_id}-{t}" for t in FACT_TABLES])).drop("batch_id")


def committed_fact_counts(store: Store) -> DataFrame:
    """Rows per file present in the three committed targets."""
    bil = store.read("mm_bil").select(F.col("file_data_id").alias("file_id"))
    wechsel = store.read("mm_wechsel").select(F.col("file_data_id").alias("file_id"))
    tariff = store.read("mengen_nv_blindstrom").select("file_id")
    return bil.unionByName(wechsel).unionByName(tariff).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("facts")
    )


def ingest_metrics(store: Store, batch_id: str) -> dict[str, int]:
    """Files per outcome and documents staged by one ingest batch."""
    per_outcome = store.read_batch("outcomes", batch_id).groupBy("outcome").count().collect()
    metrics = {f"files_{r['outcome']}": int(r["count"]) for r in per_outcome}
    metrics["documents_staged"] = store.read_batch("staged", batch_id).count()
    return metrics


def process_metrics(store: Store, batch_id: str) -> dict[str, int]:
    """Files per status and rows written per target by one processing batch."""
    per_status = store.read_batch("process_status", batch_id).groupBy("status").count().collect()
    metrics = {f"files_{r['status'].lower()}": int(r["count"]) for r in per_status}
    for target in FACT_TABLES:
        metrics[f"rows_{target}"] = store.read_batch(target, batch_id).count()
    return metrics


def report_ingest(store: Store, batch_id: str) -> None:
    if LOG.isEnabledFor(logging.INFO):
        LOG.info("ingest batch %s committed: %s", batch_id, ingest_metrics(store, batch_id))


def report_process(store: Store, batch_id: str) -> None:
    if LOG.isEnabledFor(logging.INFO):
        LOG.info("process batch %s committed: %s", batch_id, process_metrics(store, batch_id))
