"""formgrid: turn landed spreadsheet and CSV submissions into analysis-ready tables.

Network operators upload monthly gas and electricity reports as workbooks or CSV files.
formgrid reads them with Spark, skips content that was already processed, breaks
workbooks into addressed cells, stages them as documents, and applies declarative form
layouts to produce monthly balance and supplier-switching facts and tariff tables,
with a per-file status ledger, all-or-nothing results per file and archiving. It also
carries plain filter, sort and load jobs for delimited user lists.

Subpackages:

* ``functions`` - column expressions (names, hashes, addresses, numbers, calendar).
* ``sources``   - readers: uploads, workbooks, CSV records, staged documents, ledgers.
* ``operators`` - layouts, reshaping, deduplication, id assignment, reports.
* ``sinks``     - table appends with metrics, atomic batch writes, archiving.
* ``plans``     - the end-to-end jobs (ingest, process, CSV load) and table-level jobs.
* ``streaming`` - Structured Streaming jobs for ingest and processing.
"""

__version__ = "0.1.0"
