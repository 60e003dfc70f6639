"""Reports over uploads, the ledger, staged documents and facts.

Each function takes DataFrames and returns a DataFrame; aggregations are partial
(map-side) before their shuffle, so a hot group (an account, a sheet name, a content
hash) is reduced to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.functions import (
    cell_address,
    extension,
    lenient_text_float,
    month_cell,
    month_name,
    utc_iso_text,
    utc_month,
    utc_year_month,
)
from formgrid.sources.ledger import layout_family
from formgrid.sources.staged import SHEET_TARGETS, sheet_target

# Relative standard deviation of the distinct-content estimate: 1% keeps each estimate
# well within 5% of the exact count (HyperLogLog++ registers of 16 KiB per group).
DISTINCT_CONTENTS_RSD = 0.01
# Rank accuracy of percentile estimates: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


# -- uploads -----------------------------------------------------------------

def scan_files(index: DataFrame) -> DataFrame:
    return index.select("object_key", "uploaded_at", "file_name", "extension", "size_bytes", "hash")


def file_name_parts(index: DataFrame) -> DataFrame:
    return index.select("object_key", "file_name", "extension").dropDuplicates(["object_key"])


def energy_types(index: DataFrame) -> DataFrame:
    return index.select("object_key", "energy").dropDuplicates(["object_key"])


def route_by_format(index: DataFrame) -> DataFrame:
    return index.select("object_key", "uploaded_at", "extension", "route")


def content_hashes(index: DataFrame) -> DataFrame:
    """Per distinct content: its size, how many uploads carried it and under how many keys."""
    return index.groupBy("hash").agg(
        F.max("size_bytes").alias("size_bytes"),
        F.count(F.lit(1)).alias("uploads"),
        F.countDistinct("object_key").alias("keys"),
    )


def duplicate_upload_groups(index: DataFrame) -> DataFrame:
    """Contents uploaded at least twice, with the key a deduplicating ingest keeps."""
    return (
        index.groupBy("hash")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.countDistinct("object_key").alias("keys"),
            F.min(F.struct("uploaded_at", "object_key")).alias("_first"),
        )
        .where(F.col("uploads") >= 2)
        .select("hash", "uploads", "keys", F.col("_first.object_key").alias("kept_key"))
    )


def diff_new_files(index: DataFrame) -> DataFrame:
    """First upload per key and the later uploads a path-only check would miss."""
    return index.groupBy("object_key").agg(
        F.min("uploaded_at").alias("first_uploaded_at"),
        (F.count(F.lit(1)) - 1).alias("later_uploads"),
    )


def latest_object_versions(index: DataFrame) -> DataFrame:
    """The latest upload of every key, so corrected re-uploads replace earlier ones."""
    latest = index.groupBy("object_key").agg(
        F.max_by(F.struct("uploaded_at", "size_bytes", "hash"), "uploaded_at").alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    return latest.select(
        "object_key", "_latest.uploaded_at", "_latest.size_bytes", "_latest.hash", "versions"
    )


def removable_uploads(index: DataFrame, status: DataFrame, until: str) -> DataFrame:
    """Which objects may leave the bucket because the archive holds their present content.

    ``status`` has the reason for which an upload was rejected, if it was. The archive took
    all others that arrived before ``until`` (a UTC time) and holds them by hash and file
    name. A later correction under the same key is therefore not removable, unless its
    content was archived under that name before. Columns: object_key, uploaded_at and hash
    of the latest upload, and removable.
    """
    archived = status.where(
        F.col("reason").isNull() & (F.col("uploaded_at") < F.lit(until).cast("timestamp"))
    ).select("hash", "file_name").distinct().withColumn("removable", F.lit(True))
    present = index.groupBy("object_key").agg(
        F.max(F.struct("uploaded_at", "hash", "file_name")).alias("latest")
    ).select("object_key", "latest.*")
    return present.join(archived, ["hash", "file_name"], "left").select(
        "object_key", "uploaded_at", "hash", F.coalesce("removable", F.lit(False)).alias("removable"))


def uploads_per_account(index: DataFrame) -> DataFrame:
    return index.groupBy("uploaded_by", utc_year_month(F.col("uploaded_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("size_bytes").alias("bytes"),
        F.countDistinct("hash").alias("contents"),
    )


def approx_distinct_contents(index: DataFrame) -> DataFrame:
    return index.groupBy("uploaded_by").agg(
        F.approx_count_distinct("hash", DISTINCT_CONTENTS_RSD).cast("double").alias("contents"),
        F.count(F.lit(1)).alias("uploads"),
    )


def iso_timestamps(index: DataFrame) -> DataFrame:
    return index.select("object_key", "uploaded_at", utc_iso_text(F.col("uploaded_at")).alias("iso_text"))


def month_names(index: DataFrame) -> DataFrame:
    month = utc_month(F.col("uploaded_at"))
    return index.select("object_key", "uploaded_at", month.alias("month"), month_name(month).alias("month_name"))


def month_cells(index: DataFrame) -> DataFrame:
    month = utc_month(F.col("uploaded_at"))
    return index.select("object_key", "uploaded_at", month.alias("month"), month_cell(month).alias("month_cell"))


def skip_processed_files(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Uploads whose content the ledger records as successfully processed."""
    done = ledger.where(F.col("file_events") == "Success").select("hash").distinct().withColumn("_done", F.lit(True))
    return index.join(done, "hash", "left").select(
        "object_key", "uploaded_at", "hash", F.coalesce("_done", F.lit(False)).alias("processed")
    )


def flag_known_hashes(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Uploads whose content hash appears in the ledger with any status."""
    known = ledger.groupBy("hash").agg(F.count(F.lit(1)).alias("_statuses"))
    return index.join(known, "hash", "left").select(
        "object_key", "uploaded_at", "hash",
        F.col("_statuses").isNotNull().alias("known"),
        F.coalesce("_statuses", F.lit(0)).cast("long").alias("statuses"),
    )


# -- ledger and staging --------------------------------------------------------

def orphan_staged_sheets(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    return documents.join(ledger.select("file_id"), "file_id", "left_anti").select(
        "staging_id", "file_id", "sheet_name"
    )


def stale_processing_files(ledger: DataFrame) -> DataFrame:
    return ledger.where(
        (F.col("file_events") == "Processing") & (extension(F.col("file_name")) == "csv")
    ).select("file_id", "file_name")


def status_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("file_events", "energy").agg(
        F.count(F.lit(1)).alias("files"), F.countDistinct("hash").alias("contents")
    )


def sheet_inventory(documents: DataFrame) -> DataFrame:
    return documents.groupBy("sheet_name").agg(
        F.count(F.lit(1)).alias("documents"), F.countDistinct("file_id").alias("files")
    )


def staged_file_summary(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    per_file = documents.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count("sheet_name").alias("sheets"),
        F.count(F.when(F.col("sheet_name").isin(*SHEET_TARGETS), 1)).alias("known_sheets"),
        F.min("time_created").alias("first_staged"),
    )
    ids = ledger.select("file_id").distinct().withColumn("_in", F.lit(True))
    return per_file.join(ids, "file_id", "left").select(
        "file_id", "documents", "sheets", "known_sheets",
        F.coalesce("_in", F.lit(False)).alias("in_ledger"), "first_staged",
    )


def route_sheets(documents: DataFrame) -> DataFrame:
    return documents.select("staging_id", "file_id", "sheet_name", sheet_target(F.col("sheet_name")).alias("target"))


def attach_energy_type(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    files = documents.select("file_id").distinct()
    return files.join(ledger.select("file_id", "energy"), "file_id").select(
        "file_id", "energy", layout_family(F.col("energy")).alias("family")
    )


def pending_files(ledger: DataFrame, documents: DataFrame) -> DataFrame:
    sheets = (
        documents.where(F.col("sheet_name").isNotNull())
        .groupBy("file_id")
        .agg(F.array_sort(F.collect_set("sheet_name")).alias("sheet_names"))
    )
    pending = ledger.where(F.col("file_events") == "Processing")
    return pending.join(sheets, "file_id").select("file_id", "file_name", "energy", "sheet_names")


def cell_addresses(cells: DataFrame) -> DataFrame:
    """Distinct stored addresses with row, column and standard A1 form."""
    stored = cells.select(F.col("cell").alias("stored"), "row", "col").distinct()
    return stored.select("stored", "row", "col", cell_address(F.col("row"), F.col("col")).alias("address"))


# -- facts ---------------------------------------------------------------------

def form_coverage(balance: DataFrame) -> DataFrame:
    return balance.groupBy("file_data_id", "key_data").agg(
        F.count("value_data").alias("months"), F.sum("value_data").alias("value_sum")
    )


def last_reported_month(balance: DataFrame) -> DataFrame:
    reported = F.col("value_data").isNotNull()
    return balance.groupBy("file_data_id").agg(
        F.max(F.when(reported, F.col("monat").cast("int"))).alias("last_month"),
        F.countDistinct(F.when(reported, F.col("key_data"))).alias("keys_reported"),
    )


def balance_total_check(balance: DataFrame, totals: DataFrame) -> DataFrame:
    """Monthly sums against the annual-total cell, per balance sheet and key."""
    sums = balance.groupBy(F.col("file_data_id").alias("file_id"), "key_data").agg(
        F.coalesce(F.sum("value_data"), F.lit(0.0)).alias("month_sum")
    )
    numeric = totals.where(F.col("annual_total").isNotNull())
    joined = sums.join(numeric, ["file_id", "key_data"])
    tolerance = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs("annual_total"))
    return joined.select(
        "file_id", "key_data", "month_sum", "annual_total",
        (F.abs(F.col("month_sum") - F.col("annual_total")) <= tolerance).alias("matches"),
    )


def switching_totals(switching: DataFrame) -> DataFrame:
    reported = F.col("value_data").isNotNull()
    return switching.groupBy("family", "key_data", "monat").agg(
        F.countDistinct(F.when(reported, F.col("file_data_id"))).alias("files"),
        F.sum("value_data").alias("total"),
    )


def value_quantiles(switching: DataFrame) -> DataFrame:
    values = switching.where(F.col("value_data").isNotNull())
    q = F.percentile_approx("value_data", [0.5, 0.9], QUANTILE_ACCURACY)
    return values.groupBy("family", "key_data").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "family", "key_data", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def tariff_level_totals(tariff: DataFrame) -> DataFrame:
    """Per tariff block and level: documents, numeric end-consumer volumes and their total.

    Rows from ``reshape.tariff_rows`` carry the volume converted like balance values
    (``endverbraucher_number``); plain tariff rows are converted from their text.
    """
    if "endverbraucher_number" in tariff.columns:
        number = F.col("endverbraucher_number")
    else:
        number = lenient_text_float(F.col("endverbraucher_wv"))
    return tariff.withColumn("_n", number).groupBy("ckey").agg(
        F.count(F.lit(1)).alias("documents"), F.count("_n").alias("numeric"), F.sum("_n").alias("total")
    )
