"""Workbook and CSV decoding, on files built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from formgrid.plans import ingest as I
from formgrid.sources.csvfile import UnreadableCsv, read_csv_bytes, unique_header
from formgrid.sources.workbook import UnreadableWorkbook, read_workbook, workbook_cells
from tests.workbooks import build_workbook

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

BOOK = build_workbook({
    "MM_Bil": {
        (1, 1): "Title row", (3, 1): "kept", (3, 2): 0, (3, 3): "null", (3, 4): "NuLl",
        (3, 5): " null", (3, 6): "NA", (3, 7): "#N/A", (3, 8): ("error", "#DIV/0!"),
        (4, 1): True, (4, 2): ("date", 45383), (4, 3): ("date", 45403.16452),
        (4, 27): "column AA", (5, 1): ("formula", "SUM(B3:B3)", 7), (5, 2): ("inline", "inline text"),
        (5, 3): ("rich", ["rich ", "text"]), (5, 4): "  padded  ", (6, 2): -1234.5,
    },
    "Empty": {(1, 1): "only a title"},
    "MM_BIL": {(2, 2): "n/a"},
})


def uploads(spark, files):
    rows = [(key, T0 + dt.timedelta(seconds=i), content) for i, (key, content) in enumerate(files)]
    raw = spark.createDataFrame(rows, "object_key string, uploaded_at timestamp, content binary")
    return I.prepared_uploads(raw.withColumn("uploaded_by", F.lit(None).cast("string"))
                              .withColumn("size_bytes", F.length("content")))


def test_read_workbook_raw_cells():
    sheets = read_workbook(BOOK)
    assert [(i, n) for i, n, _ in sheets] == [(0, "MM_Bil"), (1, "Empty"), (2, "MM_BIL")]
    rows, cols, kinds, texts, numbers = sheets[0][2]
    cells = {(r, c): (k, t, n) for r, c, k, t, n in zip(rows, cols, kinds, texts, numbers)}
    assert cells[(3, 8)] == ("error", "#DIV/0!", None)
    assert cells[(4, 1)] == ("boolean", "true", None)
    assert cells[(4, 2)] == ("datetime", None, 45383.0)
    assert cells[(4, 27)][1] == "column AA"
    assert cells[(5, 1)] == ("number", None, 7.0)
    assert cells[(5, 3)][1] == "rich text"


def test_unreadable_workbooks():
    for content in (BOOK[: len(BOOK) // 2], b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\0" * 100, b"plain"):
        with pytest.raises(UnreadableWorkbook):
            read_workbook(content)


def test_kept_cells_and_addresses(spark):
    up = uploads(spark, [("in/a/Book_Gas_1.xlsx", BOOK)])
    cells = workbook_cells(I.decoded_workbooks(up)).collect()
    got = {(c.sheet_name, c.cell): (c.value_type, c.text, c.number) for c in cells}
    assert ("MM_Bil", "A1") not in got
    assert got[("MM_Bil", "A3")] == ("string", "kept", None)
    assert got[("MM_Bil", "B3")] == ("number", None, 0.0)
    assert got[("MM_Bil", "E3")] == ("string", " null", None)
    for dropped in ("C3", "D3", "F3", "G3", "H3"):
        assert ("MM_Bil", dropped) not in got
    assert got[("MM_Bil", "B4")] == ("datetime", "2024-04-01T00:00:00", None)
    assert got[("MM_Bil", "C4")] == ("datetime", "2024-04-21T03:56:54.528000", None)
    assert got[("MM_Bil", "AA4")][1] == "column AA"
    assert got[("MM_Bil", "A4")] == ("boolean", "true", None)
    assert got[("MM_Bil", "D5")][1] == "  padded  "
    assert not any(sheet == "Empty" for sheet, _ in got)
    assert not any(sheet == "MM_BIL" for sheet, _ in got)


def test_manifest_and_staged_json(spark):
    import json
    up = uploads(spark, [("in/a/Book_Gas_1.xlsx", BOOK)])
    books = I.decoded_workbooks(up)
    manifest = I.manifest(books).collect()
    assert [m.sheet_names for m in manifest] == [["MM_Bil"]]
    docs = I.sheet_documents(books).collect()
    assert len(docs) == 1
    doc = json.loads(docs[0].json_data)
    assert doc["A3"] == "kept" and doc["B3"] == 0 and doc["A4"] is True
    assert doc["B4"] == "2024-04-01T00:00:00" and doc["B6"] == -1234.5
    assert doc["AA4"] == "column AA" and docs[0].cell_count == len(doc)


def test_statuses(spark):
    files = [
        ("in/ok.xlsx", BOOK),
        ("in/cut.xlsx", BOOK[:300]),
        ("in/old.xls", b"\xd0\xcf\x11\xe0" + b"\0" * 64),
        ("in/notes.txt", b"hello"),
        ("in/empty.csv", b""),
        ("in/header.csv", b"a,b\r\n"),
        ("in/data.csv", b"a,b\r\n1,2\r\n"),
        ("in/titles.xlsx", build_workbook({"S": {(1, 1): "title only"}})),
    ]
    up = uploads(spark, files)
    status = I.upload_status(up, I.decoded_workbooks(up), I.decoded_csvs(up))
    got = {r.object_key: r.reason for r in status.collect()}
    assert got == {
        "in/ok.xlsx": None, "in/cut.xlsx": "unreadable", "in/old.xls": "unreadable",
        "in/notes.txt": "unsupported", "in/empty.csv": "empty", "in/header.csv": "no data",
        "in/data.csv": None, "in/titles.xlsx": "no data",
    }


def test_csv_rules():
    header, rows = read_csv_bytes(
        'name,name,code,,note\r\n"Müller, A",x,007,,"line\r\nbreak"\r\n\r\nB,NA\r\n'.encode()
    )
    assert header == ["name", "name.1", "code", "Unnamed: 3", "note"]
    assert rows == [["Müller, A", "x", "007", None, "line\r\nbreak"], ["B", None, None, None, None]]
    assert read_csv_bytes(b"") == ([], [])
    assert read_csv_bytes(b"a,b\n") == (["a", "b"], [])
    with pytest.raises(UnreadableCsv):
        read_csv_bytes(b"a,b\n1,2,3\n")
    with pytest.raises(UnreadableCsv):
        read_csv_bytes(b"a,b\n\xff\xfe,1\n")
    assert unique_header(["a", "a", "a.1"]) == ["a", "a.1", "a.1.1"]


def test_csv_records_and_document(spark):
    import json
    up = uploads(spark, [("in/x.csv", b"k,v\r\n1,\r\n2,b\r\n")])
    tables = I.decoded_csvs(up)
    from formgrid.sources.csvfile import csv_records
    recs = sorted((r.record_no, r.field, r.value) for r in csv_records(tables).collect())
    assert recs == [(0, "k", "1"), (0, "v", None), (1, "k", "2"), (1, "v", "b")]
    doc = I.csv_documents(tables).collect()[0]
    assert doc.record_count == 2
    assert json.loads(doc.json_data) == [{"k": "1", "v": None}, {"k": "2", "v": "b"}]


def test_cells_without_references_take_row_and_column_from_position():
    import io
    import zipfile

    from tests.workbooks import FIXED
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    sheet = (f'<worksheet xmlns="{main}"><sheetData>'
             '<row r="1"><c><v>1</v></c></row>'
             '<row><c><v>2</v></c><c><v>3</v></c></row>'
             '<row r="5"><c r="C5"><v>4</v></c><c><v>5</v></c></row>'
             '</sheetData></worksheet>')
    base = build_workbook({"S": {(1, 1): 0}})
    buf = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(base)) as src, zipfile.ZipFile(buf, "w") as out:
        for info in src.infolist():
            data = sheet.encode() if info.filename.endswith("sheet1.xml") else src.read(info)
            out.writestr(zipfile.ZipInfo(info.filename, FIXED), data)
    rows, cols, _, _, numbers = read_workbook(buf.getvalue())[0][2]
    assert list(zip(rows, cols, numbers)) == [(1, 1, 1.0), (2, 1, 2.0), (2, 2, 3.0), (5, 3, 4.0), (5, 4, 5.0)]


def test_correction_diff_between_versions(spark):
    from formgrid.plans.corrections import correction_diff
    old = build_workbook({"MM_Bil": {(1, 1): "t", (11, 3): 1, (12, 3): 2, (13, 3): "n.v."}})
    new = build_workbook({"MM_Bil": {(1, 1): "t", (11, 3): 1, (12, 3): 5, (14, 3): 7}})
    key = "in/NB1_Gas_2024_01.xlsx"
    up = uploads(spark, [(key, old), (key, new), ("in/other_Gas_.xlsx", new)])
    rows = {(r.cell, r.change): (r.key_data, r.monat, r.old_number, r.new_number, r.old_text)
            for r in correction_diff(I.decoded_workbooks(up)).collect()}
    assert rows == {
        ("C12", "changed"): ("2023", "1", 2.0, 5.0, None),
        ("C13", "removed"): ("2024", "1", None, None, "n.v."),
        ("C14", "added"): ("2025", "1", None, 7.0, None),
    }


def test_csv_files_are_handed_over_in_parts_of_bounded_size():
    import pyarrow as pa

    from formgrid.sources import csvfile
    lines = 30_000
    content = b"a,b\n" + b"1,2\n" * lines
    batch = pa.RecordBatch.from_pydict({"object_key": [f"{i}.csv" for i in range(9)], "content": [content] * 8 + [b""]})
    parts = list(csvfile._decoder(["object_key"])(iter([batch])))
    assert [key for p in parts for key in p.column("object_key").to_pylist()] == [f"{i}.csv" for i in range(9)]
    assert [len(r) for p in parts for r in p.column("records")] == [lines] * 8 + [0]
    assert max(p.num_rows for p in parts) <= 4


def test_decoding_a_workbook_starts_no_garbage_collection():
    import gc
    book = build_workbook({"S": {(r, c): r * c for r in range(2, 400) for c in range(1, 30)}})
    runs = []
    note = lambda phase, info: runs.append(phase)
    gc.callbacks.append(note)
    try:
        sheets = read_workbook(book)
    finally:
        gc.callbacks.remove(note)
    assert len(sheets[0][2][0]) == 398 * 29
    assert runs == [] and gc.isenabled()


def test_large_parts_are_decoded_like_small_ones(monkeypatch):
    from formgrid.sources import workbook
    at_once = read_workbook(BOOK)
    monkeypatch.setattr(workbook, "_WHOLE_PART_BYTES", 0)
    assert read_workbook(BOOK) == at_once


def test_only_keys_with_several_contents_are_compared(spark):
    from formgrid.plans.corrections import corrected_uploads
    up = uploads(spark, [("a.xlsx", b"1"), ("a.xlsx", b"2"), ("b.xlsx", b"1"), ("c.xlsx", b"3"),
                         ("c.xlsx", b"3"), ("d.csv", b"1"), ("d.csv", b"2")])
    assert [r.object_key for r in corrected_uploads(up, up).collect()] == ["a.xlsx", "a.xlsx"]
