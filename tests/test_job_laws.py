"""Jobs without expected-result SQL, against brute force or their stated laws."""

from __future__ import annotations

import collections
import hashlib

from formgrid.functions import MISSING_TEXT_TOKENS
from formgrid.plans import jobs
from formgrid.sources.csvfile import UnreadableCsv, read_csv_bytes
from formgrid.sources.workbook import UnreadableWorkbook, read_workbook


def distinct_uploads(spark, root):
    rows = spark.read.parquet(f"{root}/bucket_objects.parquet").collect()
    return {(r.object_key, r.uploaded_at): bytes(r.content) for r in rows}


def missing(kind, text):
    return kind == "error" or (kind == "string" and (text.lower() == "null" or text in MISSING_TEXT_TOKENS))


def workbooks(uploads):
    for (key, at), content in uploads.items():
        if key.rsplit(".", 1)[-1].lower() in ("xlsx", "xls") and content:
            try:
                yield key, at, read_workbook(content)
            except UnreadableWorkbook:
                pass


def test_manifest_and_cell_counts(spark, tables_small):
    uploads = distinct_uploads(spark, tables_small)
    manifest, counts, errors = {}, {}, {}
    for key, at, sheets in workbooks(uploads):
        names = []
        for _, name, (rows, _, kinds, texts, _) in sheets:
            kept = sum(1 for r, k, t in zip(rows, kinds, texts) if r > 1 and not missing(k, t))
            dropped = sum(1 for r, k, t in zip(rows, kinds, texts) if r > 1 and missing(k, t))
            bad = sum(1 for k in kinds if k == "error")
            if kept:
                names.append(name)
            if kept + dropped:
                counts[(key, at, name)] = (kept, dropped)
            if bad:
                errors[(key, at, name)] = bad
        if names:
            manifest[(key, at)] = names
    got = {(r.object_key, r.uploaded_at): r.sheet_names for r in jobs.build_manifest(spark, tables_small).collect()}
    assert got == manifest
    got = {(r.object_key, r.uploaded_at, r.sheet_name): (r.kept, r.dropped)
           for r in jobs.drop_null_cells(spark, tables_small).collect()}
    assert got == counts
    got = {(r.object_key, r.uploaded_at, r.sheet_name): r.errors
           for r in jobs.workbook_error_cells(spark, tables_small).collect()}
    assert got == errors
    cells = jobs.read_workbook_cells(spark, tables_small).count()
    assert cells == sum(k for k, _ in counts.values())


def test_csv_header_families(spark, tables_small):
    families = collections.Counter()
    with_records = collections.Counter()
    for (key, _), content in distinct_uploads(spark, tables_small).items():
        if key.rsplit(".", 1)[-1].lower() == "csv" and content:
            try:
                header, records = read_csv_bytes(content)
            except UnreadableCsv:
                continue
            if header:
                families[",".join(header)] += 1
                with_records[",".join(header)] += bool(records)
    got = {r.header: (r.uploads, r.with_records) for r in jobs.csv_header_families(spark, tables_small).collect()}
    assert got == {h: (n, with_records[h]) for h, n in families.items()}


def test_register_files_laws(spark, tables_small):
    ledger = spark.read.parquet(f"{tables_small}/file_registry.parquet")
    top = max(r.file_id for r in ledger.collect())
    first = {(r.object_key, r.uploaded_at): r.file_id for r in jobs.register_files(spark, tables_small).collect()}
    again = {(r.object_key, r.uploaded_at): r.file_id for r in jobs.register_files(spark, tables_small).collect()}
    assert first == again and len(set(first.values())) == len(first) and min(first.values()) > top


def test_value_quantiles_rank_error(spark, tables_small):
    families = {r.file_id: r.family for r in jobs.attach_energy_type(spark, tables_small).collect()}
    grouped = collections.defaultdict(list)
    for r in jobs.unpivot_switching(spark, tables_small).collect():
        if r.value_data is not None:
            grouped[(families[r.file_data_id], r.key_data)].append(r.value_data)
    for r in jobs.value_quantiles(spark, tables_small).collect():
        data = sorted(grouped[(r.family, r.key_data)])
        n = len(data)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # 1-based ranks of the chosen value; one rank of slack for the discrete steps.
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_contents_error(spark, tables_small):
    rows = spark.read.parquet(f"{tables_small}/bucket_objects.parquet").collect()
    exact = collections.defaultdict(set)
    uploads = collections.defaultdict(set)
    for r in rows:
        exact[r.uploaded_by].add(hashlib.sha256(bytes(r.content)).hexdigest())
        uploads[r.uploaded_by].add((r.object_key, r.uploaded_at))
    for r in jobs.approx_distinct_contents(spark, tables_small).collect():
        assert abs(r.contents - len(exact[r.uploaded_by])) <= 0.05 * len(exact[r.uploaded_by])
        assert r.uploads == len(uploads[r.uploaded_by])
