"""Operators that prepare text collections for training language models.

Each module holds one operator: quality rules, line deduplication, near-duplicate
search, benchmark decontamination, sequence packing, language-model scoring, licence
scans, web archives, chat formatting, URL filters, phrase mining, conversation repair and
quality by labelled neighbours. ``queries`` applies them to a folder of tables. Nothing outside this subpackage imports it.
"""
