"""Process: staged documents of pending files to balance, switching and tariff facts.

Pending files are ledger rows in ``Processing``. Sheets are chosen by exact name;
each file's energy type picks its layout family. A file whose known sheet documents
cannot be read, or whose rows fail to be written, ends ``Failed`` and keeps no row in
any target; every other pending file ends ``Success``, also when it has no known sheet.

Per-file atomicity is expressed with set operations instead of transactions: failed
files are found first and anti-joined out of every target before anything is written,
and the status events are written last as the commit marker (see ``sinks.store``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.operators import reshape as R
from formgrid.operators.joins import filter_by_keys
from formgrid.session import checkpoint_root
from formgrid.sources.staged import (
    BALANCE_SHEET,
    SHEET_TARGETS,
    SWITCHING_SHEET,
    TARIFF_SHEET,
)

STATUS_COLUMNS = ["file_id", "status", "bil_rows", "wechsel_rows", "tariff_rows"]


def pending_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows awaiting processing."""
    return ledger.where(F.col("file_events") == "Processing")


def pending_documents(documents: DataFrame, pending: DataFrame) -> DataFrame:
    """Staged documents of pending files (the pending id set is broadcast when small)."""
    return filter_by_keys(documents, pending.select("file_id"), ["file_id"])


def parsed_forms(documents: DataFrame, pending: DataFrame) -> DataFrame:
    """The documents of pending files that feed a fact table, parsed once for all steps."""
    checkpoint_root(documents.sparkSession)
    return R.parsed_documents(documents, pending, SHEET_TARGETS).checkpoint(eager=True)


def facts(forms: DataFrame, year: str | None = R.DEFAULT_YEAR) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Balance, switching and tariff rows (with staging_id) of parsed documents."""
    of_sheet = lambda sheet: forms.where(F.col("sheet_name") == sheet)
    return (R.balance_facts(of_sheet(BALANCE_SHEET), year), R.switching_facts(of_sheet(SWITCHING_SHEET), year),
            R.tariff_rows(of_sheet(TARIFF_SHEET)))


def failed_files(forms: DataFrame, failing: Iterable[int] = ()) -> DataFrame:
    """Files that must fail: those with a parsed document that is not a readable JSON object of
    scalars, plus the ids in ``failing``."""
    failed = forms.where(F.col("entries").isNull()).select("file_id").distinct()
    ids = sorted({int(f) for f in failing})
    if ids:
        given = forms.sparkSession.createDataFrame([(f,) for f in ids], "file_id long")
        failed = failed.unionByName(given).distinct()
    return failed


def file_status(pending: DataFrame, failed: DataFrame, balance: DataFrame, switching: DataFrame,
                tariff: DataFrame) -> DataFrame:
    """Per pending file: Success or Failed and its row count in each target."""
    counts = [
        balance.groupBy(F.col("file_data_id").alias("file_id")).agg(F.count(F.lit(1)).alias("bil_rows")),
        switching.groupBy(F.col("file_data_id").alias("file_id")).agg(F.count(F.lit(1)).alias("wechsel_rows")),
        tariff.groupBy("file_id").agg(F.count(F.lit(1)).alias("tariff_rows")),
    ]
    status = pending.select("file_id").join(failed.withColumn("_failed", F.lit(True)), "file_id", "left")
    for c in counts:
        status = status.join(c, "file_id", "left")
    return status.select(
        "file_id",
        F.when(F.col("_failed"), F.lit("Failed")).otherwise(F.lit("Success")).alias("status"),
        *[F.when(F.col("_failed"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("long").alias(c)
          for c in ("bil_rows", "wechsel_rows", "tariff_rows")],
    )


def plan(documents: DataFrame, ledger: DataFrame, failing: Iterable[int] = (),
         year: str | None = R.DEFAULT_YEAR) -> dict[str, DataFrame]:
    """Facts to write and the status of every pending file, without writing anything.

    Returns ``mm_bil``, ``mm_wechsel`` and ``mengen_nv_blindstrom`` (rows of successful
    files only) and ``status`` (file_id, status, bil_rows, wechsel_rows, tariff_rows).
    ``failing`` names file ids whose writing is made to fail.
    """
    pending = pending_ledger(ledger).select("file_id", "energy", "file_events")
    forms = parsed_forms(pending_documents(documents, pending), pending)
    failed = failed_files(forms, failing)
    balance, switching, tariff = facts(forms.join(failed, "file_id", "left_anti"), year)
    return {
        "mm_bil": balance.select("staging_id", *R.FACT_COLUMNS),
        "mm_wechsel": switching.select("staging_id", *R.FACT_COLUMNS),
        "mengen_nv_blindstrom": tariff.select("staging_id", *R.TARIFF_COLUMNS),
        "status": file_status(pending, failed, balance, switching, tariff),
    }
