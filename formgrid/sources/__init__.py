"""Readers: landed uploads, workbooks, CSV records, staged documents and ledgers."""
