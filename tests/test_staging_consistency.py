"""Documents staged from bucket uploads equal those the staging store already holds
for the same content (as parsed JSON)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from formgrid.plans import ingest as I


def test_staged_documents_match_existing_staging(spark, tables_small):
    raw = spark.read.parquet(f"{tables_small}/bucket_objects.parquet")
    uploads = I.prepared_uploads(raw)
    mine = I.sheet_documents(I.decoded_workbooks(uploads)).select(
        "hash", "sheet_name", F.col("json_data").alias("mine")
    )
    ledger = spark.read.parquet(f"{tables_small}/file_registry.parquet").select("file_id", "hash")
    staged = spark.read.parquet(f"{tables_small}/staged_sheets.parquet").where(
        F.col("sheet_name").isNotNull()
    ).select("file_id", "sheet_name", F.col("json_data").alias("theirs"))
    pairs = (
        mine.join(ledger, "hash").join(staged, ["file_id", "sheet_name"])
        .dropDuplicates(["file_id", "sheet_name"]).collect()
    )
    assert pairs
    for pair in pairs:
        assert json.loads(pair.mine) == json.loads(pair.theirs), (pair.file_id, pair.sheet_name)
