"""Semicolon-separated files with a header and per-column inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formgrid.functions import MISSING_TEXT_TOKENS
from formgrid.functions.numbers import lenient_text_float
from formgrid.sources.records import read_records


def read_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited text with a header, null the missing-value tokens, infer types.

    Spark's CSV reader takes a single ``nullValue`` and keeps 'NA' and similar tokens as
    text, and it reads a file whose quoted fields may hold line breaks in one task. Here
    many tasks share a large file (``sources.records``). Tokens are nulled, and each
    column is cast to the narrowest of long, double, boolean or string that all of its
    values fit (as a type-inferring reader would). The first record of every file is its
    header; columns are named by the first file's, including leading blanks. Short
    records end in nulls, and surplus fields are left out.
    """
    names = (
        spark.read.option("header", "true").option("sep", sep).option("escape", '"').option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path).columns
    )
    records = read_records(spark, path, sep).where(~F.col("first"))
    values = [F.get("fields", F.lit(i)) for i in range(len(names))]
    cleaned = records.select(*[
        F.when(~value.isin(*MISSING_TEXT_TOKENS), value).alias(name) for name, value in zip(names, values)])
    checks = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        checks += [
            F.count(col).alias(f"{c}\x00n"),
            F.count(col.try_cast("long")).alias(f"{c}\x00long"),
            F.count(F.when(~F.contains(col, F.lit("_")), lenient_text_float(col))).alias(f"{c}\x00double"),
            F.count(F.when(F.lower(col).isin("true", "false"), 1)).alias(f"{c}\x00boolean"),
        ]
    counts = cleaned.agg(*checks).first().asDict()
    typed = []
    for c in cleaned.columns:
        n = counts[f"{c}\x00n"]
        kind = "string"
        if n and counts[f"{c}\x00long"] == n:
            kind = "long"
        elif n and counts[f"{c}\x00double"] == n:
            kind = "double"
        elif n and counts[f"{c}\x00boolean"] == n:
            kind = "boolean"
        typed.append(F.col(f"`{c}`").cast(kind).alias(c) if kind != "string" else F.col(f"`{c}`"))
    return cleaned.select(*typed)
