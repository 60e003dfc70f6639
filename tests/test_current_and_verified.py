"""Current figures, sheet reports and staging checks on made-up workbooks."""

from __future__ import annotations

import hashlib
import io
import json
import zipfile
from datetime import datetime

import pytest

from formgrid.plans import jobs
from tests.workbooks import build_workbook

EVENTS = "object_key string, uploaded_by string, uploaded_at timestamp, size_bytes long, content binary"
LEDGER = "file_id long, file_name string, hash string, file_events string, energy string"
STAGED = "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string"


def damaged(book: bytes, part: str, old: str, new: str) -> bytes:
    """The workbook with one of its parts spoilt on purpose."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(book)) as source, zipfile.ZipFile(out, "w") as target:
        for name in source.namelist():
            text = source.read(name).decode()
            target.writestr(name, text.replace(old, new) if name == part else text)
    return out.getvalue()


FIRST = build_workbook({"MM_Bil": {(11, 3): 1.0}, "Notes": {(2, 1): "x"}})
SECOND = build_workbook({"MM_Bil": {(11, 3): 2.0, (11, 4): "n.v.", (12, 3): True, (500, 3): 9}})
MIXED = build_workbook({"bad": {(2, 1): 77}, "good": {(2, 27): 5, (3, 1): "a", (4, 1): ("date", 45000.5)},
                        "blank": {(1, 1): "head"}, "lost": {(2, 1): "text"}})
MIXED = damaged(MIXED, "xl/worksheets/sheet1.xml", "<v>77</v>", "<v>seven</v>")
MIXED = damaged(MIXED, "xl/worksheets/sheet4.xml", "<v>2</v>", "<v>-1</v>")


def write(spark, folder, uploads, ledger=(), staged=()):
    rows = [(key, "me", datetime(2025, 1, day), len(c), bytearray(c)) for key, day, c in uploads]
    for name, content, schema in (("bucket_objects", rows, EVENTS), ("file_registry", list(ledger), LEDGER),
                                  ("staged_sheets", list(staged), STAGED)):
        spark.createDataFrame(content, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_only_the_latest_version_and_one_copy_count(spark, tmp_path):
    tables = write(spark, tmp_path, [
        ("a_Gas_.xlsx", 1, FIRST), ("a_Gas_.xlsx", 2, SECOND), ("a_Gas_.xlsx", 3, SECOND[:90]),
        ("b_Gas_.xlsx", 4, SECOND), ("c_Gas_.xlsx", 1, FIRST), ("c_Gas_.xlsx", 5, SECOND)])
    found = jobs.current_figures(spark, tables).collect()
    assert {(r.object_key, r.uploaded_at.day) for r in found} == {("a_Gas_.xlsx", 2)}
    assert len(found) == 3 and {(r.monat, r.value) for r in found} == {("1", 2.0), ("1", 1.0), ("2", None)}


def test_damaged_sheets_are_reported_and_the_rest_is_read(spark, tmp_path):
    tables = write(spark, tmp_path, [("m.xlsx", 1, MIXED), ("no.xlsx", 1, b"no workbook")])
    found = {r.sheet_index: (r.sheet_name, r.status, r.cells) for r in jobs.sheet_read_report(spark, tables).collect()}
    assert found == {0: ("bad", "damaged", 0), 1: ("good", "read", 3), 2: ("blank", "empty", 0),
                     3: ("lost", "damaged", 0)}


def test_staging_is_compared_cell_by_cell(spark, tmp_path):
    digest = hashlib.sha256(MIXED).hexdigest()
    good = {"[2": 5.0, "A3": "b", "A4": "2023-03-15T12:00:00.000500", "Z9": 1}
    tables = write(
        spark, tmp_path, [("m.xlsx", 1, MIXED), ("again.xlsx", 2, MIXED)],
        [(i, "m.xlsx", digest, "Success", "Gas") for i in (1, 2, 3)] + [(4, "x", "other", "Success", "Gas")],
        [(10, 1, "good", None, json.dumps(good)), (11, 2, "good", None, "not json"),
         (12, 2, "new", None, '{"A2": "5"}'), (13, 4, "good", None, "{}")])
    found = {tuple(r) for r in jobs.verify_staging(spark, tables).collect()}
    assert found == {(1, "good", 10, 2, 1, 0, 1), (2, "good", 11, 0, 0, 3, 0),
                     (2, "new", 12, 0, 0, 0, 1), (3, "good", None, 0, 0, 3, 0)}
