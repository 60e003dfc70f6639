"""The operators applied to a folder of tables.

Each function reads its whole tables and returns one row per document, page,
conversation or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.llm import (
    decontaminate,
    language_model,
    licences,
    line_dedup,
    neighbours,
    packing,
    phrases,
    quality,
    simhash,
    tokens,
    urls,
    warc,
)
from formgrid.session import new_run_dir, read_table

MAX_TOKENS = 4096


def word_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether the base and certified rules keep it."""
    judged = quality.judge_documents(read_table(spark, tables, "documents"),
                                     read_table(spark, tables, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept")


def drop_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, those dropped as shared, and the digest of what stays."""
    cleaned = line_dedup.deduplicate_lines(read_table(spark, tables, "documents"))
    return cleaned.select("document.doc_id", F.col("lines").alias("n_lines"),
                          F.col("dropped").alias("n_dropped"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    grouped = simhash.group_documents(read_table(spark, tables, "documents"))
    return grouped.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document's pieces in sequences of at most 4096 tokens."""
    return pack(read_table(spark, tables, "documents"))


def pack(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents; the ids themselves are reduced to their CRC-32."""
    pieces = tokens.tokenize_documents(documents, word_vocabulary(), MAX_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length",
                           F.crc32("ids").alias("ids_crc32"))
    return packing.pack_pieces(pieces, MAX_TOKENS)


def find_benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold benchmark items, verbatim or with other values."""
    leaks = decontaminate.find_leaks(read_table(spark, tables, "documents"),
                                     read_table(spark, tables, "benchmark"))
    return leaks.select("doc_id", "item_id", "windows", "same_values")


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by a model of nine tenths of them."""
    documents = read_table(spark, tables, "documents")
    model = language_model.train(documents.where(~language_model.held_out(F.col("doc_id"))),
                                 new_run_dir(spark, "language-model"))
    return language_model.score(documents, model).select(
        "doc_id", language_model.held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        "n_known", F.lit(model.sums["tokens"]).cast("long").alias("train_tokens"),
        "base_score", "score")


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages as web archives and describe every record read back from them."""
    folder = new_run_dir(spark, "web-archive")
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def filter_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's URL, by rule or by the trained trees."""
    return urls.judge_urls(read_table(spark, tables, "pages"))


def find_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences stated in documents."""
    return licences.scan_licences(read_table(spark, tables, "documents"))


def mine_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of every language whose words hold together best."""
    return phrases.mine_phrases(read_table(spark, tables, "documents"))


def classify_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document by its labelled neighbours; a quarter of the labels is held
    out, so that the scores of those documents can be tested."""
    documents, labels = (read_table(spark, tables, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    scored = neighbours.score(documents, neighbours.train(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
