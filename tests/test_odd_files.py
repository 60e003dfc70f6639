"""Odd files and cells must not stop or spoil a batch. All inputs are made up."""

from __future__ import annotations

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from formgrid.functions import address_col, address_row
from formgrid.functions.numbers import lenient_text_float
from formgrid.operators.forms import detect_form_family
from formgrid.operators.reshape import unpivot_switching
from formgrid.plans.pipeline import run_process
from formgrid.session import new_run_dir
from formgrid.sinks.archive import open_location
from formgrid.sinks.store import Store
from formgrid.sources.bucket import distinct_uploads
from formgrid.sources.csvfile import UnreadableCsv, read_csv_bytes
from formgrid.sources.delimited import read_delimited
from formgrid.sources.staged import document_entries
from formgrid.sources.workbook import UnreadableWorkbook, decode_workbooks, read_workbook, workbook_cells
from formgrid.streaming.jobs import start_process_stream, stream_status
from tests.workbooks import build_workbook

LEDGER = "file_id long, file_name string, hash string, file_events string, energy string"
STAGED = "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string"


def ledger(spark, ids):
    return spark.createDataFrame([(i, f"f{i}.xlsx", f"h{i}", "Processing", "Gas") for i in ids], LEDGER)


def staged(spark, documents):
    return spark.createDataFrame([(i, i, "MM_Bil", None, d) for i, d in documents.items()], STAGED)


def test_very_long_numbers_and_far_addresses(spark):
    row = spark.createDataFrame([("7" * 32_000, "E99999999999", "AA5", "[5", "ZZ12")],
                                "n string, far string, aa string, old string, zz string")
    found = row.select(lenient_text_float(F.col("n")), address_row(F.col("far")),
                       *(address_col(F.col(c)) for c in ("aa", "old", "zz"))).first()
    assert tuple(found) == (float("inf"), None, 27, 27, 702)


def test_csv_with_a_long_field_and_with_an_open_quote():
    header, records = read_csv_bytes(b"a,b\n1," + b"x" * 200_000)
    assert header == ["a", "b"] and len(records[0][1]) == 200_000
    with pytest.raises(UnreadableCsv):
        read_csv_bytes(b'a,b\n1,"open\n2,3\n')


def test_one_bad_document_does_not_stop_the_others(spark):
    documents = {1: '{"C11":1,"C11":2}', 2: "not json", 3: '{"C11":5,"E99999999999":1}'}
    store = Store(spark, new_run_dir(spark, "odd"))
    status = run_process(spark, store, "b", ledger(spark, documents), staged(spark, documents), year="2025")
    assert {r.file_id: r.status for r in status.collect()} == {1: "Success", 2: "Failed", 3: "Success"}
    facts = store.read("mm_bil").where("value_data is not null").select("file_data_id", "jähr", "value_data")
    assert {tuple(r) for r in facts.collect()} == {(1, "2025", 2.0), (3, "2025", 5.0)}


def test_stream_processes_files_that_land_later(spark, tmp_path):
    tables = {name: str(tmp_path / name) for name in ("ledger", "staged")}
    store = Store(spark, new_run_dir(spark, "late"))

    def land(ids):
        staged(spark, {i: json.dumps({"C11": i}) for i in ids}).write.mode("append").parquet(tables["staged"])
        ledger(spark, ids).write.mode("append").parquet(tables["ledger"])

    land([1])
    start = lambda: start_process_stream(
        spark, tables["ledger"], store, lambda: spark.read.parquet(tables["ledger"]),
        lambda: spark.read.parquet(tables["staged"]), str(tmp_path / "progress"),
        available_now=False, interval="1 second")
    query = start()
    query.processAllAvailable()
    land([2, 3])
    query.processAllAvailable()
    query.stop()
    land([4])
    query = start()
    query.processAllAvailable()
    query.stop()
    assert sorted(r.file_id for r in stream_status(store).collect()) == [1, 2, 3, 4]
    assert store.read("mm_bil").where("value_data is not null").count() == 4


def test_files_without_evidence_have_no_family(spark):
    found = detect_form_family(staged(spark, {1: '{"A1":"x"}'}), ledger(spark, [1])).first()
    assert (found.file_id, found.detected_family, found.gas_votes) == (1, None, 0)


def test_locations_of_object_stores_are_translated(tmp_path):
    assert open_location(f"file:{tmp_path}")[1] == str(tmp_path)
    assert open_location(str(tmp_path))[1] == str(tmp_path)
    files, path = open_location("s3a://bucket/archive?region=eu-central-1")
    assert (files.type_name, path) == ("s3", "bucket/archive")


def with_part(content: bytes, part: str, text: str) -> bytes:
    """The workbook with one part replaced."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            new.writestr(name, text if name == part else old.read(name))
    return out.getvalue()


def test_a_malformed_sheet_is_skipped_and_listed(spark):
    # Deliberately broken sheets: cut-off XML, and a row number beyond any sheet.
    book = build_workbook({"good": {(2, 1): 5}, "bad": {(2, 1): 6}})
    part = "xl/worksheets/sheet2.xml"
    cut = with_part(book, part, "<worksheet><sheetData><row")
    far = with_part(book, part, '<worksheet><row><c r="A99999999999"><v>1</v></c></row></worksheet>')
    rows = [("cut.xlsx", None, bytearray(cut)), ("far.xlsx", None, bytearray(far))]
    uploads = spark.createDataFrame(rows, "object_key string, uploaded_at timestamp, content binary")
    found = decode_workbooks(uploads).collect()
    assert [(r.problem, [s.sheet_name for s in r.sheets], [s.sheet_name for s in r.skipped])
            for r in found] == [(None, ["good"], ["bad"])] * 2
    with pytest.raises(UnreadableWorkbook):
        read_workbook(with_part(build_workbook({"bad": {(2, 1): 6}}), "xl/worksheets/sheet1.xml", "<"))


def test_only_whole_objects_of_scalars_are_documents(spark):
    good = ['{}', ' {"A1" : "x,}\\"{", "B2":null ,"C3":-1.5e3}\n', '{"A1":true}']
    bad = ['{"C11":1} trailing', '{"C11":{"x":1}}', '{"C11":[1]}', '{"C11":1,}', '[1]', "", '{"C11":1']
    long = json.dumps({f"A{i}": "text " * 9 for i in range(50_000)})
    frame = spark.createDataFrame([(d,) for d in [*good, long, *bad]], "d string")
    sizes = [r[0] for r in frame.select(F.size(document_entries(F.col("d")))).collect()]
    assert sizes[:4] == [0, 3, 1, 50_000] and all(n in (None, -1) for n in sizes[4:])


def test_null_cells_give_no_switching_fact(spark):
    documents = {1: '{"E11":null,"F11":3,"G11":"x"}'}
    rows = staged(spark, documents).withColumn("sheet_name", F.lit("MM_Wechsel"))
    facts = unpivot_switching(rows, ledger(spark, [1])).select("value_data").collect()
    assert sorted(r[0] or 0 for r in facts) == [0, 3]


def test_delimited_values_and_types(spark, tmp_path):
    (tmp_path / "list.csv").write_text('a; b;c;d;e\n1;1.5;1d;null;"two\nlines"\nnull;2;3;NA;x\n')
    found = read_delimited(spark, str(tmp_path / "list.csv"))
    assert found.dtypes == [("a", "bigint"), (" b", "double"), ("c", "string"), ("d", "string"), ("e", "string")]
    assert [tuple(r) for r in found.orderBy(" b").collect()] == [
        (1, 1.5, "1d", None, "two\nlines"), (None, 2.0, "3", None, "x")]


def test_repeated_events_are_removed_without_moving_contents(spark, tmp_path):
    events = [(f"k{i % 30}", None, bytearray(b"x")) for i in range(50)]
    schema = "object_key string, uploaded_at timestamp, content binary"
    frame = spark.createDataFrame(events, schema).withColumn("uploaded_at", F.lit("2024-01-01").cast("timestamp"))
    frame.repartition(5).write.parquet(str(tmp_path / "events"))
    found = distinct_uploads(spark.read.parquet(str(tmp_path / "events")))
    assert sorted(r.object_key for r in found.collect()) == sorted({k for k, _, _ in events})
    assert "_metadata" in found._jdf.queryExecution().analyzed().toString()


def test_early_dates_and_time_zones(spark):
    given = {("date", 1): "1900-01-01T00:00:00", ("date", 59.5): "1900-02-28T12:00:00",
             ("date", 61): "1900-03-01T00:00:00", ("iso", "1900-01-01"): "1900-01-01T00:00:00",
             ("iso", "2024-01-01T00:00:00+01:00"): "2023-12-31T23:00:00",
             ("iso", "2024-01-01T06:00:00Z"): "2024-01-01T06:00:00"}
    book = build_workbook({"S": {(row, 1): value for row, value in enumerate(given, 2)}})
    late = build_workbook({"S": {(2, 1): ("date", 0)}}, date1904=True)
    broken = build_workbook({"S": {(2, 1): ("iso", "soon")}, "T": {(2, 1): 1}})
    frame = spark.createDataFrame([("a", None, book), ("b", None, late), ("c", None, broken)],
                                  "object_key string, uploaded_at timestamp, content binary")
    cells = workbook_cells(decode_workbooks(frame)).collect()
    assert [c.text for c in sorted(cells, key=lambda c: c.row) if c.object_key == "a"] == list(given.values())
    assert [c.text for c in cells if c.object_key == "b"] == ["1904-01-01T00:00:00"]
    assert [c.sheet_name for c in cells if c.object_key == "c"] == ["T"]
