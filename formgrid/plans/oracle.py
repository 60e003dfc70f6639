"""Expected-result SQL for DuckDB: what table-level jobs return, stated independently.

Each constant is a query over views named like the tables (``bucket_objects``,
``file_registry``, ``staged_sheets``, ``user_exports``). They are written independently
of the Spark code: layouts appear as row and column arithmetic, numbers are parsed by
their own pattern. Tests run them on the same tables and compare results.
"""

from __future__ import annotations

_UPLOADS = """
WITH uploads AS (
    SELECT DISTINCT ON (object_key, uploaded_at)
        object_key, uploaded_by, uploaded_at, content,
        octet_length(content) AS size_bytes,
        sha256(content) AS hash,
        string_split(object_key, '/')[-1] AS file_name
    FROM bucket_objects
), named AS (
    SELECT *, lower(string_split(file_name, '.')[-1]) AS extension,
        CASE regexp_extract(file_name, '_(Gas|Strom)_', 1) WHEN '' THEN 'Unknown'
             ELSE regexp_extract(file_name, '_(Gas|Strom)_', 1) END AS energy
    FROM uploads
)
"""

SCAN_FILES_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, file_name, extension, size_bytes, hash FROM named
"""

FILE_NAME_PARTS_SQL = _UPLOADS + """
SELECT DISTINCT object_key, file_name, extension FROM named
"""

ENERGY_TYPE_SQL = _UPLOADS + """
SELECT DISTINCT object_key, energy FROM named
"""

ROUTE_BY_FORMAT_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, extension,
    CASE WHEN extension IN ('xlsx', 'xls') THEN 'workbook'
         WHEN extension = 'csv' THEN 'csv' ELSE 'skip' END AS route
FROM named
"""

CONTENT_HASH_SQL = _UPLOADS + """
SELECT hash, max(size_bytes) AS size_bytes, count(*) AS uploads,
    count(DISTINCT object_key) AS keys
FROM named GROUP BY hash
"""

DUPLICATE_UPLOAD_GROUPS_SQL = _UPLOADS + """
SELECT hash, count(*) AS uploads, count(DISTINCT object_key) AS keys,
    first(object_key ORDER BY uploaded_at, object_key) AS kept_key
FROM named GROUP BY hash HAVING count(*) >= 2
"""

DIFF_NEW_FILES_SQL = _UPLOADS + """
SELECT object_key, min(uploaded_at) AS first_uploaded_at,
    count(*) FILTER (WHERE uploaded_at > (SELECT min(u2.uploaded_at) FROM named u2
                                          WHERE u2.object_key = named.object_key)) AS later_uploads
FROM named GROUP BY object_key
"""

LATEST_OBJECT_VERSIONS_SQL = _UPLOADS + """
SELECT object_key, max(uploaded_at) AS uploaded_at,
    arg_max(size_bytes, uploaded_at) AS size_bytes, arg_max(hash, uploaded_at) AS hash,
    count(*) AS versions
FROM named GROUP BY object_key
"""

UPLOADS_PER_ACCOUNT_SQL = _UPLOADS + """
SELECT uploaded_by, strftime(timezone('UTC', uploaded_at), '%Y-%m') AS month,
    count(*) AS uploads, sum(size_bytes) AS bytes, count(DISTINCT hash) AS contents
FROM named GROUP BY ALL
"""

ISO_TIMESTAMP_SQL = _UPLOADS + """
SELECT object_key, uploaded_at,
    strftime(timezone('UTC', uploaded_at), '%Y-%m-%dT%H:%M:%S')
    || CASE WHEN epoch_us(uploaded_at) % 1000000 <> 0
            THEN '.' || lpad(CAST(epoch_us(uploaded_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
    AS iso_text
FROM named
"""

MONTH_NAME_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, month(timezone('UTC', uploaded_at)) AS month,
    ['Jänner', 'Februar', 'März', 'April', 'Mai', 'Juni', 'Juli', 'August', 'September',
     'Oktober', 'November', 'Dezember'][month(timezone('UTC', uploaded_at))] AS month_name
FROM named
"""

MONTH_CELL_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, month(timezone('UTC', uploaded_at)) AS month,
    chr(CAST(66 + month(timezone('UTC', uploaded_at)) AS INTEGER)) || '11' AS month_cell
FROM named
"""

SKIP_PROCESSED_FILES_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, hash,
    hash IN (SELECT hash FROM file_registry WHERE file_events = 'Success') AS processed
FROM named
"""

FLAG_KNOWN_HASHES_SQL = _UPLOADS + """
SELECT object_key, uploaded_at, hash,
    (SELECT count(*) FROM file_registry r WHERE r.hash = named.hash) > 0 AS known,
    (SELECT count(*) FROM file_registry r WHERE r.hash = named.hash) AS statuses
FROM named
"""

ORPHAN_STAGED_SHEETS_SQL = """
SELECT staging_id, file_id, sheet_name FROM staged_sheets
WHERE file_id NOT IN (SELECT file_id FROM file_registry)
"""

STALE_PROCESSING_FILES_SQL = """
SELECT file_id, file_name FROM file_registry
WHERE file_events = 'Processing' AND lower(string_split(file_name, '.')[-1]) = 'csv'
"""

STATUS_SUMMARY_SQL = """
SELECT file_events, energy, count(*) AS files, count(DISTINCT hash) AS contents
FROM file_registry GROUP BY ALL
"""

SHEET_INVENTORY_SQL = """
SELECT sheet_name, count(*) AS documents, count(DISTINCT file_id) AS files
FROM staged_sheets GROUP BY sheet_name
"""

STAGED_FILE_SUMMARY_SQL = """
SELECT file_id, count(*) AS documents, count(sheet_name) AS sheets,
    count(*) FILTER (WHERE sheet_name IN ('MM_Bil', 'MM_Wechsel', 'Mengen für NV und Blindstrom'))
        AS known_sheets,
    file_id IN (SELECT file_id FROM file_registry) AS in_ledger,
    min(time_created) AS first_staged
FROM staged_sheets GROUP BY file_id
"""

ROUTE_SHEETS_SQL = """
SELECT staging_id, file_id, sheet_name,
    CASE sheet_name WHEN 'MM_Bil' THEN 'mm_bil' WHEN 'MM_Wechsel' THEN 'mm_wechsel'
        WHEN 'Mengen für NV und Blindstrom' THEN 'mengen_nv_blindstrom' END AS target
FROM staged_sheets
"""

ATTACH_ENERGY_TYPE_SQL = """
SELECT DISTINCT s.file_id, r.energy,
    CASE WHEN r.energy = 'Gas' THEN 'Gas' ELSE 'other' END AS family
FROM staged_sheets s JOIN file_registry r USING (file_id)
"""

PENDING_FILES_SQL = """
SELECT r.file_id, r.file_name, r.energy, list_sort(list(DISTINCT s.sheet_name)) AS sheet_names
FROM file_registry r JOIN staged_sheets s USING (file_id)
WHERE r.file_events = 'Processing' AND s.sheet_name IS NOT NULL
GROUP BY ALL
"""

# A JSON value of a staged cell as a number, by the rules of Python's float(): JSON
# numbers as they are, booleans 1 / 0, text trimmed and matched against the grammar.
_DIGITS = "[0-9](?:_?[0-9])*"
_FLOAT_TEXT = (
    f"^[+-]?(?:(?:{_DIGITS}(?:[.](?:{_DIGITS})?)?|[.]{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    "|(?i:inf|infinity|nan))$"
)


def _lenient(value: str) -> str:
    text = f"regexp_replace(json_extract_string({value}, '$'), '^\\s+|\\s+$', '', 'g')"
    return f"""CASE json_type({value})
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, '{_FLOAT_TEXT}')
                                 THEN try_cast(replace({text}, '_', '') AS DOUBLE) END
        WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string({value}, '$') = 'true' THEN 1.0 ELSE 0.0 END
        WHEN 'NULL' THEN NULL
        ELSE CAST(json_extract_string({value}, '$') AS DOUBLE) END"""


# Gas balance keys 2022..2025 on rows 11..14, 2026..2029 on 29..32, 2031..2032 on
# 34..35, January to December in columns C..N; other energy: keys 1633..1651 on rows
# 11..29, columns D..O.
_BALANCE_GRID = """
balance_keys AS (
    SELECT 'Gas' AS family, k AS key_num,
        CASE WHEN k <= 2025 THEN k - 2011 WHEN k <= 2029 THEN k - 1997 ELSE k - 1997 END AS row_num,
        3 AS first_col
    FROM range(2022, 2033) t(k) WHERE k <> 2030
    UNION ALL
    SELECT 'other', k, k - 1622, 4 FROM range(1633, 1652) t(k)
), balance_docs AS (
    SELECT s.file_id, s.json_data, CASE WHEN r.energy = 'Gas' THEN 'Gas' ELSE 'other' END AS family
    FROM staged_sheets s JOIN file_registry r USING (file_id) WHERE s.sheet_name = 'MM_Bil'
), balance AS (
    SELECT d.file_id AS file_data_id, '2024' AS "jähr", CAST(m AS VARCHAR) AS monat,
        CAST(k.key_num AS VARCHAR) AS key_data,
        chr(CAST(64 + k.first_col + m - 1 AS INTEGER)) || k.row_num AS address,
        json_extract(d.json_data, '$."' || chr(CAST(64 + k.first_col + m - 1 AS INTEGER)) || k.row_num || '"') AS v
    FROM balance_docs d JOIN balance_keys k USING (family), range(1, 13) t(m)
)
"""

UNPIVOT_BALANCE_SQL = "WITH " + _BALANCE_GRID + f"""
SELECT file_data_id, "jähr", monat, key_data, {_lenient('v')} AS value_data FROM balance
"""

FORM_COVERAGE_SQL = "WITH " + _BALANCE_GRID + f""",
facts AS (SELECT file_data_id, key_data, {_lenient('v')} AS value_data FROM balance)
SELECT file_data_id, key_data, count(value_data) AS months, sum(value_data) AS value_sum
FROM facts GROUP BY ALL
"""

LAST_REPORTED_MONTH_SQL = "WITH " + _BALANCE_GRID + f""",
facts AS (SELECT file_data_id, key_data, CAST(monat AS INTEGER) AS m, {_lenient('v')} AS value_data
          FROM balance)
SELECT file_data_id, max(m) FILTER (WHERE value_data IS NOT NULL) AS last_month,
    count(DISTINCT key_data) FILTER (WHERE value_data IS NOT NULL) AS keys_reported
FROM facts GROUP BY file_data_id
"""

# Gas switching keys 1652..1665 on rows 11..24 and 1666..1860 on rows 35..229, January
# to December in columns E..P; other energy: keys 1..16 on rows 11..26 and 17..903 on
# rows 43..929, columns F..Q. Only cells present in the document give a row.
_SWITCHING_CELLS = """
switching_docs AS (
    SELECT s.file_id, s.json_data, CASE WHEN r.energy = 'Gas' THEN 'Gas' ELSE 'other' END AS family
    FROM staged_sheets s JOIN file_registry r USING (file_id) WHERE s.sheet_name = 'MM_Wechsel'
), cells AS (
    SELECT file_id, family, k AS address, json_extract(json_data, '$."' || k || '"') AS v,
        ascii(k[1]) - 64 AS col, CAST(k[2:] AS INTEGER) AS row_num
    FROM (SELECT file_id, family, json_data, unnest(json_keys(json_data)) AS k FROM switching_docs)
), placed AS (
    SELECT *, CASE
        WHEN family = 'Gas' AND row_num BETWEEN 11 AND 24 THEN row_num + 1641
        WHEN family = 'Gas' AND row_num BETWEEN 35 AND 229 THEN row_num + 1631
        WHEN family = 'other' AND row_num BETWEEN 11 AND 26 THEN row_num - 10
        WHEN family = 'other' AND row_num BETWEEN 43 AND 929 THEN row_num - 26 END AS key_num,
        col - CASE WHEN family = 'Gas' THEN 4 ELSE 5 END AS m
    FROM cells
), switching AS (
    SELECT file_id AS file_data_id, family, '2024' AS "jähr", CAST(m AS VARCHAR) AS monat,
        CAST(key_num AS VARCHAR) AS key_data, address, v
    FROM placed WHERE key_num IS NOT NULL AND m BETWEEN 1 AND 12
      AND json_type(v) <> 'NULL'
)
"""

UNPIVOT_SWITCHING_SQL = "WITH " + _SWITCHING_CELLS + f"""
SELECT file_data_id, "jähr", monat, key_data, {_lenient('v')} AS value_data FROM switching
"""

SWITCHING_TOTALS_SQL = "WITH " + _SWITCHING_CELLS + f""",
facts AS (SELECT family, key_data, monat, file_data_id, {_lenient('v')} AS value_data FROM switching)
SELECT family, key_data, monat,
    count(DISTINCT file_data_id) FILTER (WHERE value_data IS NOT NULL) AS files,
    sum(value_data) AS total
FROM facts GROUP BY ALL
"""

# Tariff levels i = 1..7: ckey B.2.8.i on row i + 2 (fields in D, E, F, G) and ckey
# B.2.9.i on row i + 12 (fields in D and H).
_TARIFF = """
tariff_docs AS (
    SELECT s.file_id, s.json_data FROM staged_sheets s
    WHERE s.sheet_name = 'Mengen für NV und Blindstrom'
      AND s.file_id IN (SELECT file_id FROM file_registry)
), levels AS (
    SELECT 'B.2.8' AS prefix, i, i + 2 AS row_num, 'E' AS volume_col FROM range(1, 8) t(i)
    UNION ALL SELECT 'B.2.9', i, i + 12, 'H' FROM range(1, 8) t(i)
), tariff AS (
    SELECT l.prefix || '.' || l.i AS ckey, CAST(l.i AS VARCHAR) AS ebene,
        json_extract(d.json_data, '$.D' || l.row_num) AS titel,
        json_extract(d.json_data, '$.' || l.volume_col || l.row_num) AS volume,
        CASE WHEN l.prefix = 'B.2.8' THEN json_extract(d.json_data, '$.F' || l.row_num) END AS einspeiser,
        CASE WHEN l.prefix = 'B.2.8' THEN json_extract(d.json_data, '$.G' || l.row_num) END AS pumpspeicher,
        d.file_id
    FROM tariff_docs d, levels l
)
"""


def _as_text(value: str) -> str:
    return f"""CASE json_type({value}) WHEN 'VARCHAR' THEN json_extract_string({value}, '$')
        WHEN 'NULL' THEN NULL ELSE CAST({value} AS VARCHAR) END"""


EXTRACT_TARIFF_BLOCKS_SQL = "WITH " + _TARIFF + f"""
SELECT ckey, ebene, {_as_text('titel')} AS ebene_titel, {_as_text('volume')} AS endverbraucher_wv,
    {_as_text('einspeiser')} AS einspeiser, {_as_text('pumpspeicher')} AS pumpspeicher,
    CAST(NULL AS VARCHAR) AS kommentar, file_id
FROM tariff
"""

TARIFF_LEVEL_TOTALS_SQL = "WITH " + _TARIFF + f""",
volumes AS (SELECT ckey, {_lenient('volume')} AS n FROM tariff)
SELECT ckey, count(*) AS documents, count(n) AS numeric, sum(n) AS total FROM volumes GROUP BY ckey
"""

FILTER_CONTAINS_SQL = """
SELECT export_file, line_no, username, identifier, first_name, last_name
FROM user_exports WHERE regexp_matches(first_name, 'ra')
"""

RENAME_SELECT_SQL = "SELECT first_name AS field_name FROM user_exports"

CSV_FILTER_LOAD_SQL = """
SELECT first_name AS field_name FROM user_exports WHERE regexp_matches(first_name, 'ra')
"""

LOAD_METRICS_SQL = """
SELECT 'simple_csv' AS target_table, count(*) AS row_count
FROM user_exports WHERE regexp_matches(first_name, 'ra')
"""

_STAGED_CELLS = """
staged_cells AS (
    SELECT staging_id, file_id, sheet_name, k AS cell, json_extract(json_data, '$."' || k || '"') AS v
    FROM (SELECT staging_id, file_id, sheet_name, json_data, unnest(json_keys(json_data)) AS k
          FROM staged_sheets WHERE sheet_name IS NOT NULL AND json_valid(json_data))
    WHERE json_type(json_extract(json_data, '$."' || k || '"')) <> 'NULL'
)
"""

READ_STAGED_SHEETS_SQL = "WITH " + _STAGED_CELLS + """
SELECT staging_id, file_id, sheet_name, cell, CAST(cell[2:] AS INTEGER) AS row,
    ascii(cell[1]) - 64 AS col,
    CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
        AS value_type,
    CASE WHEN json_type(v) IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(v, '$') END AS text,
    CASE WHEN json_type(v) NOT IN ('VARCHAR', 'BOOLEAN') THEN CAST(json_extract_string(v, '$') AS DOUBLE) END
        AS number
FROM staged_cells
"""

LENIENT_FLOAT_SQL = "WITH " + _STAGED_CELLS + f"""
SELECT staging_id, cell, {_lenient('v')} AS number FROM staged_cells
"""

# Column numbers as letters: one letter up to 26, two letters up to 702.
CELL_ADDRESS_SQL = "WITH " + _STAGED_CELLS + """,
parsed AS (SELECT DISTINCT cell AS stored, CAST(cell[2:] AS INTEGER) AS row, ascii(cell[1]) - 64 AS col
           FROM staged_cells)
SELECT stored, row, col,
    CASE WHEN col <= 26 THEN chr(CAST(64 + col AS INTEGER))
         ELSE chr(CAST(64 + (col - 1) // 26 AS INTEGER)) || chr(CAST(65 + (col - 1) % 26 AS INTEGER)) END
    || CAST(row AS VARCHAR) AS address
FROM parsed
"""

_COVERS = """
WITH covers AS (
    SELECT staging_id, file_id, json_data::JSON ->> '$.B4' AS operator,
        try_cast(left(json_data::JSON ->> '$.B5', 10) AS DATE) AS reported
    FROM staged_sheets JOIN file_registry USING (file_id)
    WHERE sheet_name = 'Deckblatt' AND json_type(json_data::JSON, '$.B4') = 'VARCHAR'
        AND json_type(json_data::JSON, '$.B5') = 'VARCHAR'
)
"""

REPORTING_GAPS_SQL = _COVERS + """
, reported AS (
    SELECT DISTINCT operator, date_trunc('month', reported) AS month FROM covers
    WHERE reported IS NOT NULL
), owed AS (
    SELECT operator, unnest(generate_series(min(month), (SELECT max(month) FROM reported),
        INTERVAL 1 MONTH)) AS month
    FROM reported GROUP BY operator
), missing AS (
    SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY operator ORDER BY month)
        AS INTEGER)) AS run
    FROM owed ANTI JOIN reported USING (operator, month)
)
SELECT operator, strftime(min(month), '%Y-%m') AS first_missing,
    strftime(max(month), '%Y-%m') AS last_missing, count(*) AS months,
    max(month) = (SELECT max(month) FROM reported) AS ongoing
FROM missing GROUP BY operator, run
"""

ORACLE_SQL: dict[str, str] = {
    "read_staged_sheets": READ_STAGED_SHEETS_SQL,
    "lenient_float": LENIENT_FLOAT_SQL,
    "cell_address": CELL_ADDRESS_SQL,
    "scan_files": SCAN_FILES_SQL,
    "file_name_parts": FILE_NAME_PARTS_SQL,
    "energy_type": ENERGY_TYPE_SQL,
    "route_by_format": ROUTE_BY_FORMAT_SQL,
    "content_hash": CONTENT_HASH_SQL,
    "duplicate_upload_groups": DUPLICATE_UPLOAD_GROUPS_SQL,
    "diff_new_files": DIFF_NEW_FILES_SQL,
    "latest_object_versions": LATEST_OBJECT_VERSIONS_SQL,
    "uploads_per_account": UPLOADS_PER_ACCOUNT_SQL,
    "iso_timestamp": ISO_TIMESTAMP_SQL,
    "month_name": MONTH_NAME_SQL,
    "month_cell": MONTH_CELL_SQL,
    "skip_processed_files": SKIP_PROCESSED_FILES_SQL,
    "flag_known_hashes": FLAG_KNOWN_HASHES_SQL,
    "orphan_staged_sheets": ORPHAN_STAGED_SHEETS_SQL,
    "stale_processing_files": STALE_PROCESSING_FILES_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "sheet_inventory": SHEET_INVENTORY_SQL,
    "staged_file_summary": STAGED_FILE_SUMMARY_SQL,
    "route_sheets": ROUTE_SHEETS_SQL,
    "attach_energy_type": ATTACH_ENERGY_TYPE_SQL,
    "pending_files": PENDING_FILES_SQL,
    "unpivot_balance": UNPIVOT_BALANCE_SQL,
    "form_coverage": FORM_COVERAGE_SQL,
    "last_reported_month": LAST_REPORTED_MONTH_SQL,
    "unpivot_switching": UNPIVOT_SWITCHING_SQL,
    "reporting_gaps": REPORTING_GAPS_SQL,
    "switching_totals": SWITCHING_TOTALS_SQL,
    "extract_tariff_blocks": EXTRACT_TARIFF_BLOCKS_SQL,
    "tariff_level_totals": TARIFF_LEVEL_TOTALS_SQL,
    "filter_contains": FILTER_CONTAINS_SQL,
    "rename_select": RENAME_SELECT_SQL,
    "csv_filter_load": CSV_FILTER_LOAD_SQL,
    "load_metrics": LOAD_METRICS_SQL,
}
