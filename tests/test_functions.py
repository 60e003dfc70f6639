"""Scalar column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from formgrid import functions as G


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr.alias("x")).collect()]


def test_content_hash(spark):
    got = one(spark, G.content_hash(F.col("b")), [(b"abc",), (b"",)], "b binary")
    assert got == [
        "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad",
        "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855",
    ]


def test_file_name_and_extension(spark):
    keys = [("a/b/X.Y.XLSX",), ("noext",), ("eingang/2024/01/1/Kopie von a, b ü.csv",)]
    names = one(spark, G.file_name(F.col("k")), keys, "k string")
    assert names == ["X.Y.XLSX", "noext", "Kopie von a, b ü.csv"]
    exts = one(spark, G.extension(G.file_name(F.col("k"))), keys, "k string")
    assert exts == ["xlsx", "noext", "csv"]


def test_energy_type(spark):
    names = [("1_Gas_24.xlsx",), ("a_Strom_Gas_b",), ("x_gas_1",), ("Gas_1",), ("XGas_",), (None,)]
    got = one(spark, G.energy_type(F.col("n")), names, "n string")
    assert got == ["Gas", "Strom", "Unknown", "Unknown", "Unknown", None]


def test_route(spark):
    got = one(spark, G.route(F.col("e")), [("xlsx",), ("xls",), ("csv",), ("pdf",)], "e string")
    assert got == ["workbook", "workbook", "csv", "skip"]


def test_cell_address_and_letters(spark):
    rows = [(11, 3), (2, 26), (2, 27), (5, 52), (1, 703), (1, 16384)]
    got = one(spark, G.cell_address(F.col("r"), F.col("c")), rows, "r int, c int")
    assert got == ["C11", "Z2", "AA2", "AZ5", "AAA1", "XFD1"]


def test_stored_address_parts(spark):
    rows = [("C11",), ("[5",), ("A1",), ("bad",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(G.address_row(F.col("s")), G.address_col(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [(11, 3), (5, 27), (1, 1), (None, None)]


def test_lenient_float_text(spark):
    texts = [" 1.5 ", "1e3", "1_000", "inf", "-Infinity", "NaN", "1,5", "1d", "0x1p3", "true", "",
             "-", "n.v.", ".5", "5.", "1__0", "_1", "١٢", None]
    got = one(spark, G.lenient_text_float(F.col("t")), [(t,) for t in texts], "t string")
    assert got[:3] == [1.5, 1000.0, 1000.0]
    assert got[3] == float("inf") and got[4] == float("-inf") and got[5] != got[5]
    assert got[6:13] == [None] * 7
    assert got[13:15] == [0.5, 5.0]
    assert got[15:] == [None] * 4
    assert one(spark, G.lenient_text_float(F.col("t")), [(".5",), ("5.",), ("1__0",), ("_1",), ("١٢",)],
               "t string") == [0.5, 5.0, None, None, None]


def test_lenient_float_typed(spark):
    rows = [("number", None, 2.5), ("boolean", "true", None), ("boolean", "false", None),
            ("string", "12", None), ("string", "x", None)]
    got = one(spark, G.lenient_float(F.col("t"), F.col("s"), F.col("n")), rows,
              "t string, s string, n double")
    assert got == [2.5, 1.0, 0.0, 12.0, None]


def test_missing_text(spark):
    texts = ["null", "NuLl", "NA", "#N/A", "", "0", " null", "n.v.", None]
    got = one(spark, G.is_missing_text(F.col("t")), [(t,) for t in texts], "t string")
    assert got == [True, True, True, True, True, False, False, False, True]


def test_iso_text_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Vienna")
    try:
        utc = dt.timezone.utc
        rows = [(dt.datetime(2024, 3, 1, 0, 0, 0, tzinfo=utc),),
                (dt.datetime(2024, 3, 1, 1, 2, 3, 500000, tzinfo=utc),)]
        df = spark.createDataFrame(rows, "t timestamp")
        got = [r[0] for r in df.select(G.utc_iso_text(F.col("t"))).collect()]
        assert got == ["2024-03-01T00:00:00", "2024-03-01T01:02:03.500000"]
        months = [r[0] for r in df.select(G.utc_year_month(F.col("t"))).collect()]
        assert months == ["2024-03", "2024-03"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_excel_serial_iso(spark):
    got = one(spark, G.excel_serial_iso(F.col("s")), [(45383.0,), (45403.16452,), (45383.9999999999,)],
              "s double")
    assert got == ["2024-04-01T00:00:00", "2024-04-21T03:56:54.528000", "2024-04-02T00:00:00"]


def test_month_name_and_cell(spark):
    rows = [(1,), (12,), (0,), (-1,), (13,)]
    assert one(spark, G.month_name(F.col("m")), rows, "m int") == ["Jänner", "Dezember", None, None, None]
    assert one(spark, G.month_cell(F.col("m")), rows, "m int") == ["C11", "N11", None, None, None]
