"""DataFrame operators: layouts, reshaping, deduplication, ids and reports."""
