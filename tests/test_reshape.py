"""Form layouts on staged documents built here: corners, dense counts, sparse rows."""

from __future__ import annotations

import datetime as dt
import json

from formgrid.operators import reshape as R

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def tables(spark, docs, energies):
    rows = [(i + 1, fid, sheet, T0, json.dumps(cells)) for i, (fid, sheet, cells) in enumerate(docs)]
    documents = spark.createDataFrame(
        rows, "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string"
    )
    ledger = spark.createDataFrame(
        [(fid, f"f{fid}.xlsx", f"h{fid}", "Processing", e) for fid, e in energies.items()],
        "file_id long, file_name string, hash string, file_events string, energy string",
    )
    return documents, ledger


def facts(df):
    return {(r.file_data_id, r.key_data, int(r.monat)): r.value_data for r in df.collect()}


def test_balance_corners_and_density(spark):
    gas = {"C11": 1, "C29": 2, "N35": 3, "B11": 9, "O11": 9, "C15": 9, "C33": 9}
    other = {"D11": "4", "O29": " 5.5 ", "C11": 9, "P11": 9, "D30": 9}
    docs, ledger = tables(spark, [(1, "MM_Bil", gas), (2, "MM_Bil", other), (3, "MM_Bil", {"A1": 1})],
                          {1: "Gas", 2: "Strom", 3: "Unknown"})
    got = facts(R.unpivot_balance(docs, ledger))
    assert len([k for k in got if k[0] == 1]) == 120
    assert len([k for k in got if k[0] == 2]) == 228
    assert len([k for k in got if k[0] == 3]) == 228
    assert got[(1, "2022", 1)] == 1 and got[(1, "2026", 1)] == 2 and got[(1, "2032", 12)] == 3
    assert (1, "2030", 1) not in got
    assert sum(v is not None for k, v in got.items() if k[0] == 1) == 3
    assert got[(2, "1633", 1)] == 4 and got[(2, "1651", 12)] == 5.5
    assert sum(v is not None for k, v in got.items() if k[0] == 2) == 2


def test_switching_corners_sparse(spark):
    gas = {"E11": 1, "P24": 2, "E35": 3, "P229": 4, "D11": 9, "Q11": 9, "E25": 9, "E34": 9, "E230": 9}
    other = {"F11": 5, "Q26": 6, "F43": 7, "Q929": "n.v.", "E11": 9, "R11": 9, "F27": 9, "F42": 9,
             "F930": 9}
    docs, ledger = tables(spark, [(1, "MM_Wechsel", gas), (2, "MM_Wechsel", other)], {1: "Gas", 2: "Unknown"})
    got = facts(R.unpivot_switching(docs, ledger))
    assert got == {
        (1, "1652", 1): 1, (1, "1665", 12): 2, (1, "1666", 1): 3, (1, "1860", 12): 4,
        (2, "1", 1): 5, (2, "16", 12): 6, (2, "17", 1): 7, (2, "903", 12): None,
    }
    years = {r["jähr"] for r in R.unpivot_switching(docs, ledger).collect()}
    assert years == {"2024"}


def test_tariff_blocks(spark):
    sheet = "Mengen für NV und Blindstrom"
    cells = {"D3": "Höchstspannung", "E3": 26509.0, "F3": "1,5", "G3": True, "H3": 1,
             "D9": "Level 7", "G9": 12345678.5, "D13": "B29 first", "H13": 16642, "E13": 9,
             "D19": "B29 last", "H19": "n.v."}
    docs, ledger = tables(spark, [(1, sheet, cells), (2, sheet, {"Z99": 1}), (3, sheet, {"D3": "x"})],
                          {1: "Gas", 2: "Strom"})
    rows = {(r.file_id, r.ckey): r for r in R.extract_tariff_blocks(docs, ledger).collect()}
    assert len(rows) == 28
    first = rows[(1, "B.2.8.1")]
    assert (first.ebene, first.ebene_titel, first.endverbraucher_wv, first.einspeiser, first.pumpspeicher) == (
        "1", "Höchstspannung", "26509.0", "1,5", "true")
    assert rows[(1, "B.2.8.7")].pumpspeicher == "12345678.5"
    b291 = rows[(1, "B.2.9.1")]
    assert (b291.ebene_titel, b291.endverbraucher_wv, b291.einspeiser, b291.pumpspeicher) == (
        "B29 first", "16642", None, None)
    assert rows[(1, "B.2.9.7")].endverbraucher_wv == "n.v."
    assert all(r.kommentar is None for r in rows.values())
    assert all(r.ebene_titel is None for (f, _), r in rows.items() if f == 2)


def test_documents_without_ledger_row_are_left_out(spark):
    docs, ledger = tables(spark, [(1, "MM_Bil", {"C11": 1}), (7, "MM_Bil", {"C11": 1})], {1: "Gas"})
    assert {r.file_data_id for r in R.unpivot_balance(docs, ledger).collect()} == {1}


def test_reshaping_plan_has_no_python_and_no_layout_join(spark, tables_small):
    docs = spark.read.parquet(f"{tables_small}/staged_sheets.parquet")
    ledger = spark.read.parquet(f"{tables_small}/file_registry.parquet")
    plan = R.unpivot_balance(docs, ledger)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Join") <= 2
