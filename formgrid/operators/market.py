"""Reports of the whole market: who reported which months, and what it adds up to.

Every workbook names its network operator and the date it reports on its cover sheet. Later
reports of a year repeat the months before them, so a figure counts only once per operator.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formgrid.sources.staged import staged_cells

COVER_SHEET = "Deckblatt"
OPERATOR_CELL, DATE_CELL = "B4", "B5"


def cover_reports(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """staging_id, file_id, operator and reported date of every complete cover sheet.

    Both cells must hold text, and that of the date begins with YYYY-MM-DD. Sheets without
    them, and those of files that the ledger lacks, are left out.
    """
    covers = documents.where(F.col("sheet_name") == COVER_SHEET)
    texts = staged_cells(covers).where(
        F.col("cell").isin(OPERATOR_CELL, DATE_CELL) & (F.col("value_type") == "string"))
    date = F.when(F.col("text").rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.substring("text", 1, 10).try_cast("date"))
    sheets = texts.groupBy("staging_id", "file_id").agg(
        F.max(F.when(F.col("cell") == OPERATOR_CELL, F.col("text"))).alias("operator"),
        F.max(F.when(F.col("cell") == DATE_CELL, date)).alias("reported"))
    known = sheets.join(ledger.select("file_id"), "file_id", "left_semi")
    return known.where(F.col("operator").isNotNull() & F.col("reported").isNotNull())


def reporting_gaps(covers: DataFrame) -> DataFrame:
    """Unbroken runs of months for which an operator owes a report.

    An operator owes every month from its first reported one to the latest month that
    anybody reported. Columns: operator, first_missing and last_missing (YYYY-MM), months and
    ongoing, which is true for runs up to that latest month. Without any report, no rows.
    """
    number = F.year("reported") * 12 + F.month("reported") - 1
    months = covers.select("operator", number.alias("month")).distinct()
    latest = months.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("operator").orderBy("month"))
    runs = months.withColumn("next", following).select(
        "operator", (F.col("month") + 1).alias("first"),
        (F.coalesce("next", latest + 1) - 1).alias("last"), F.col("next").isNull().alias("ongoing"))

    def name(month: Column) -> Column:
        return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)

    return runs.where(F.col("first") <= F.col("last")).select(
        "operator", name(F.col("first")).alias("first_missing"),
        name(F.col("last")).alias("last_missing"),
        (F.col("last") - F.col("first") + 1).alias("months"), "ongoing")


def market_totals(covers: DataFrame, *facts: DataFrame) -> DataFrame:
    """Figures of all operators added up per year, family, key and month.

    ``facts`` are monthly facts with staging_id and family. Of an operator's figures for the
    same year, family, key and month, the one with the latest reported date counts, then the
    largest file_id, then the largest staging_id; nulls, NaN and infinite values are no
    figures. A file with several cover sheets takes the one with the largest staging_id.
    """
    reports = covers.groupBy("file_id").agg(
        F.max_by(F.struct("operator", "reported"), "staging_id").alias("cover"))
    place = ["family", "key_data", "monat"]
    figures = reduce(DataFrame.unionByName, (
        f.select("staging_id", F.col("file_data_id").alias("file_id"), *place, "value_data")
        for f in facts)).where(F.abs("value_data") < float("inf"))
    counting = figures.join(reports, "file_id").groupBy(
        "cover.operator", F.year("cover.reported").alias("year"), *place).agg(
        F.max_by("value_data", F.struct("cover.reported", "file_id", "staging_id")).alias("value"))
    return counting.groupBy("year", *place).agg(
        F.count(F.lit(1)).alias("operators"), F.sum("value").alias("total"))
