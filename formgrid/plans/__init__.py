"""End-to-end jobs (ingest, process, CSV load) and table-level jobs."""
