"""Whole jobs on a few made-up uploads and documents whose results are known."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from formgrid.plans import jobs
from formgrid.plans.pipeline import publish_facts, run_process
from formgrid.session import new_run_dir
from formgrid.sinks.store import Store
from formgrid.sinks.tables import append_table
from tests.workbooks import build_workbook

AT = datetime(2025, 3, 1)
EVENTS = "object_key string, uploaded_by string, uploaded_at timestamp, size_bytes long, content binary"
LEDGER = "file_id long, file_name string, hash string, file_events string, energy string"
STAGED = "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string"


@pytest.fixture()
def tables(spark, tmp_path):
    # C11 is the first monthly value of the gas balance form.
    gas = build_workbook({"MM_Bil": {(11, 3): 7.5, (11, 4): "n.v."}, "Notes": {(2, 1): "x", (3, 30): True}})
    files = {"in/a_Gas_1.xlsx": gas, "in/copy_Gas_1.xlsx": gas, "in/list.csv": b"a,b\n1,\n2,x\n",
             "in/broken.xlsx": gas[:200], "in/picture.png": b"x"}
    rows = [(key, "me", AT, len(content), bytearray(content)) for key, content in files.items()]
    ledger = [(4, "old_Gas_.xlsx", "h", "Processing", "Gas")]
    staged = [(9, 4, "MM_Bil", AT, json.dumps({"C11": 2, "D11": "3", "E11": "k.A.", "F11": None,
                                          "O11": 5, "O12": "none", "O13": "4"}))]
    for name, content, schema in (("bucket_objects", rows + rows[:1], EVENTS), ("file_registry", ledger, LEDGER),
                                  ("staged_sheets", staged, STAGED)):
        spark.createDataFrame(content, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_registration_and_staging(spark, tables):
    assert {(r.file_id, r.file_name, r.energy) for r in jobs.register_files(spark, tables).collect()} == {
        (5, "a_Gas_1.xlsx", "Gas"), (6, "list.csv", "Unknown")}
    sheets = {r.sheet_name: (r.cell_count, json.loads(r.json_data)) for r in jobs.stage_sheets(spark, tables).collect()}
    assert sheets == {"MM_Bil": (2, {"C11": 7.5, "D11": "n.v."}), "Notes": (2, {"A2": "x", "AD3": True})}
    csv = jobs.stage_csv(spark, tables).first()
    assert (csv.record_count, json.loads(csv.json_data)) == (2, [{"a": "1", "b": None}, {"a": "2", "b": "x"}])


def test_archive_and_rejects(spark, tables):
    moved = jobs.archive_files(spark, tables).collect()
    assert {r.source for r in moved} == {"in/a_Gas_1.xlsx", "in/copy_Gas_1.xlsx", "in/list.csv"}
    assert len(moved) == 3 and all(len(r.archive_path.split("/")[0]) == 64 for r in moved)
    assert {(r.path, r.reason) for r in jobs.list_rejects(spark, tables).collect()} == {
        ("in/broken.xlsx", "unreadable"), ("in/picture.png", "unsupported")}


def test_uploads_end_to_end(spark, tables):
    found = {r.object_key: (r.outcome, r.status, r.bil_rows) for r in jobs.ingest_and_process(spark, tables).collect()}
    assert found["in/a_Gas_1.xlsx"] == ("ingested", "Success", 120)
    assert found["in/copy_Gas_1.xlsx"] == ("duplicate", None, None)
    assert found["in/broken.xlsx"][0] == found["in/picture.png"][0] == "rejected"


def test_cells_that_are_not_numbers(spark, tables):
    found = jobs.non_numeric_form_cells(spark, tables).collect()
    assert [(r.file_id, r.sheet_name, r.cell, r.raw_value) for r in found] == [(4, "MM_Bil", "E11", "k.A.")]


def test_monthly_values_against_annual_totals(spark, tables):
    found = jobs.balance_total_check(spark, tables).drop("file_id").collect()
    assert {tuple(r) for r in found} == {("2022", 5.0, 5.0, True), ("2024", 0.0, 4.0, False)}


def test_facts_are_published_once_per_batch(spark, tables, tmp_path):
    store, target = Store(spark, new_run_dir(spark, "publish")), str(tmp_path / "facts")
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    with pytest.raises(ValueError):
        publish_facts(store, "b1", "parquet", folder=target)
    run_process(spark, store, "b1", read("file_registry"), read("staged_sheets"), year="2025")
    for _ in range(2):
        loads = publish_facts(store, "b1", "parquet", folder=target)
        assert {tuple(r) for r in loads.collect()} == {
            ("mm_bil", 120), ("mm_wechsel", 0), ("mengen_nv_blindstrom", 0)}
        facts = spark.read.parquet(f"{target}/mm_bil")
        assert facts.count() == 120 and facts.where("value_data = 2 AND `jähr` = '2025'").count() == 1


def test_a_second_append_adds_its_rows(spark, tmp_path):
    rows = spark.range(3)
    loads = [append_table(rows, str(tmp_path / "t"), "t").row_count for _ in range(2)]
    assert loads == [3, 3] and spark.read.parquet(str(tmp_path / "t")).count() == 6
