"""Ingest outcomes equal a brute-force evaluation of the rules in plain Python."""

from __future__ import annotations

import hashlib
import re

from formgrid.functions import MISSING_TEXT_TOKENS
from formgrid.plans import ingest as I
from formgrid.sources.csvfile import UnreadableCsv, read_csv_bytes
from formgrid.sources.workbook import UnreadableWorkbook, read_workbook


def has_kept_cell(content: bytes) -> bool:
    for _, _, (rows, _, kinds, texts, _) in read_workbook(content):
        for row, kind, text in zip(rows, kinds, texts):
            if row <= 1 or kind == "error":
                continue
            if kind == "string" and (text.lower() == "null" or text in MISSING_TEXT_TOKENS):
                continue
            return True
    return False


def reason(name: str, content: bytes) -> str | None:
    ext = name.rsplit(".", 1)[-1].lower()
    if ext not in ("xlsx", "xls", "csv"):
        return "unsupported"
    if not content:
        return "empty"
    try:
        if ext == "csv":
            return None if read_csv_bytes(content)[1] else "no data"
        return None if has_kept_cell(content) else "no data"
    except (UnreadableWorkbook, UnreadableCsv):
        return "unreadable"


def brute_force(raw_rows, ledger_rows):
    uploads = {}
    for r in raw_rows:
        uploads[(r.object_key, r.uploaded_at)] = bytes(r.content)
    success = {r.hash for r in ledger_rows if r.file_events == "Success"}
    out, seen = {}, set()
    for key, at in sorted(uploads, key=lambda k: (k[1], k[0])):
        content = uploads[(key, at)]
        name = key.rsplit("/", 1)[-1]
        digest = hashlib.sha256(content).hexdigest()
        why = reason(name, content)
        if why is not None:
            outcome = "rejected"
        elif digest in success or digest in seen:
            outcome = "duplicate"
        else:
            outcome = "ingested"
        if why is None:
            seen.add(digest)
        energy = re.search(r"_(Gas|Strom)_", name)
        out[(key, at)] = (name, digest, energy.group(1) if energy else "Unknown", outcome, why)
    return out


def test_outcomes_match_brute_force(spark, tables_small):
    raw = spark.read.parquet(f"{tables_small}/bucket_objects.parquet")
    ledger = spark.read.parquet(f"{tables_small}/file_registry.parquet")
    expected = brute_force(raw.collect(), ledger.collect())
    got = {
        (r.object_key, r.uploaded_at): (r.file_name, r.hash, r.energy, r.outcome, r.reason)
        for r in I.ingest_outcomes(raw, ledger).collect()
    }
    assert got == expected


def test_outcomes_match_brute_force_on_odd_tables(spark, tables_odd):
    raw = spark.read.parquet(f"{tables_odd}/bucket_objects.parquet")
    ledger = spark.read.parquet(f"{tables_odd}/file_registry.parquet")
    expected = brute_force(raw.collect(), ledger.collect())
    got = {
        (r.object_key, r.uploaded_at): (r.file_name, r.hash, r.energy, r.outcome, r.reason)
        for r in I.ingest_outcomes(raw, ledger).collect()
    }
    assert got == expected
