"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower case.
Keys of at least ``min_length`` code points that occur in at least ``min_documents``
documents lose all their lines except those in the largest doc_id that holds the key.

Only hashes of keys are shuffled. They are range-partitioned and sorted by document, so
the first document of each key streams past first, and each document gets back a bitmap
of the lines it keeps: one 64-bit word for every 64 lines, and none where all lines stay.
Keys that hold more than a thousandth of all lines (at most a thousand of them) would
overload one partition; they are counted with partial aggregation and joined by
broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.llm.rows import settle, text_key

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FREQUENT = 0.001


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and nothing else; texts of ASCII alone take the fast way."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def line_keys(documents: DataFrame, min_length: int) -> DataFrame:
    """doc_id, row (text key), line number and a 128-bit hash of every long enough key."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.select(
        "doc_id", text_key(F.col("text")).alias("row"),
        F.posexplode(F.split(lower_ascii(text), "\n", -1)).alias("line", "key"))
    key = F.btrim("key", F.lit(BLANKS))
    return lines.select("doc_id", "row", "line", key.alias("key")).where(
        F.length("key") >= min_length).select(
        "doc_id", "row", "line", F.xxhash64("key").alias("h1"),
        F.xxhash64(F.lit(1), "key").alias("h2"))


def repeated_lines(keys: DataFrame, min_documents: int) -> DataFrame:
    """The lines to drop: doc_id, row and line. A null doc_id counts as the smallest."""
    frequent = keys.stat.freqItems(["h1"], FREQUENT).first()[0]
    is_frequent = F.col("h1").isin(frequent) if frequent else F.lit(False)

    group = Window.partitionBy("h1", "h2")
    newest_first = group.orderBy(F.desc_nulls_last("doc_id"))
    streamed = (keys.where(~is_frequent).repartitionByRange("h1")
                .withColumn("nth", F.dense_rank().over(newest_first))
                .withColumn("holders", F.max("nth").over(group))
                .where((F.col("nth") > 1) & (F.col("holders") >= min_documents))
                .select("doc_id", "row", "line"))
    if not frequent:
        return streamed
    common = keys.where(is_frequent)
    holders = (common.groupBy("h1", "h2", "doc_id").agg(F.lit(1).alias("one"))
               .groupBy("h1", "h2").agg(F.count("one").alias("holders"),
                                        F.max("doc_id").alias("newest"))
               .where(F.col("holders") >= min_documents))
    older = common.join(F.broadcast(holders), ["h1", "h2"]).where(
        ~F.col("doc_id").eqNullSafe(F.col("newest")))
    return streamed.unionByName(older.select("doc_id", "row", "line"))


def keep_bitmaps(dropped: DataFrame) -> DataFrame:
    """Per document, the words of its keep bitmap in which a line is dropped."""
    bit = F.expr("shiftleft(1L, CAST(line % 64 AS INT))")
    return (dropped.withColumn("word", F.expr("CAST(line DIV 64 AS INT)"))
            .repartition("doc_id", "row")
            .groupBy("doc_id", "row", "word").agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
            .groupBy("doc_id", "row").agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep")))


def deduplicate_lines(documents: DataFrame, min_length: int = 20,
                      min_documents: int = 3) -> DataFrame:
    """Every document with ``lines`` (all), ``dropped`` (number) and ``kept`` (its new text).

    Returns ``document``, a struct of all input columns, beside these, so that no input
    column can clash. A null or empty text is one empty line and stays as it is; lines
    keep their own spelling and order. Repeated rows all stay, and rows that share a
    doc_id count as one document.
    """
    bitmaps = settle(keep_bitmaps(repeated_lines(
        settle(line_keys(documents, min_length)), min_documents)))
    rows = documents.select(F.struct("*").alias("document"), "doc_id",
                            text_key(F.col("text")).alias("row")).alias("rows")
    same_row = (F.col("rows.doc_id").eqNullSafe(F.col("bitmaps.doc_id"))
                & (F.col("rows.row") == F.col("bitmaps.row")))
    joined = rows.join(bitmaps.alias("bitmaps"), same_row, "left").select("document", "keep")
    text = F.coalesce("document.text", F.lit(""))
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: F.coalesce(
        F.getbit(F.try_element_at("keep", F.floor(i / 64).cast("int")), i % 64) == 1,
        F.lit(True)))
    return joined.select(
        "document", (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)
        .cast("long").alias("lines"),
        F.coalesce(F.aggregate(F.map_values("keep"), F.lit(0).cast("long"),
                               lambda n, bits: n + 64 - F.bit_count(bits)),
                   F.lit(0)).cast("long").alias("dropped"),
        F.when(F.col("keep").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("kept"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their own columns, text and n_chars holding what stays.

    Documents without dropped lines keep text and n_chars as they were.
    """
    changed = F.col("dropped") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("document.text")),
           "n_chars": F.when(changed, F.length("kept").cast("long"))
           .otherwise(F.col("document.n_chars"))}
    return deduplicate_lines(documents).select(
        *(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns))
