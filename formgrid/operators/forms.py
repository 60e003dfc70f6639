"""Form family detection from a workbook's content.

File names carry the energy type (``_Gas_`` / ``_Strom_``), but some names lack it and
the ledger then says ``Unknown``, which selects the electricity layouts. The forms
themselves tell the families apart: the month header row (row 9) starts with
'Jänner' in column C on the gas balance form and in D on the electricity one, in E on
the gas switching form and in F on the electricity one; and the key labels in column A
('Position <key>') name keys of one family's layouts. Each staged balance or switching
document votes; a file's family is the majority of its votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.sources.staged import BALANCE_SHEET, SWITCHING_SHEET, staged_cells

# January header columns per sheet: (gas column, other column).
JANUARY_COLUMNS = {BALANCE_SHEET: (3, 4), SWITCHING_SHEET: (5, 6)}
HEADER_ROW = 9
FIRST_MONTH = "Jänner"
# Key label ranges per sheet and family (column A, 'Position <key>').
KEY_RANGES = {
    BALANCE_SHEET: {"Gas": [(2022, 2032)], "other": [(1633, 1651)]},
    SWITCHING_SHEET: {"Gas": [(1652, 1860)], "other": [(1, 903)]},
}


def _key_vote(sheet: str, key):
    gas = F.lit(False)
    other = F.lit(False)
    for lo, hi in KEY_RANGES[sheet]["Gas"]:
        gas = gas | key.between(lo, hi)
    for lo, hi in KEY_RANGES[sheet]["other"]:
        other = other | key.between(lo, hi)
    return F.when(gas & ~other, 1).when(other & ~gas, -1).otherwise(0)


def form_votes(documents: DataFrame) -> DataFrame:
    """Per staged balance or switching cell that identifies a family: +1 gas, -1 other."""
    cells = staged_cells(documents.where(F.col("sheet_name").isin(*JANUARY_COLUMNS))).where(
        (F.col("row") == HEADER_ROW) | (F.col("col") == 1)
    )
    votes = None
    for sheet, (gas_col, other_col) in JANUARY_COLUMNS.items():
        header = (
            (F.col("sheet_name") == sheet) & (F.col("row") == HEADER_ROW)
            & (F.trim(F.col("text")) == FIRST_MONTH)
        )
        vote = F.when(header & (F.col("col") == gas_col), 1).when(header & (F.col("col") == other_col), -1)
        key = F.regexp_extract(F.col("text"), r"^Position\s+([0-9]+)", 1)
        label = (F.col("sheet_name") == sheet) & (F.col("col") == 1) & (key != "")
        vote = F.coalesce(vote, F.when(label, _key_vote(sheet, key.try_cast("int"))))
        votes = vote if votes is None else F.coalesce(votes, vote)
    return cells.select("file_id", votes.alias("vote")).where(F.col("vote").isNotNull() & (F.col("vote") != 0))


def detect_form_family(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file with balance or switching documents: the family its content shows.

    Columns: file_id, file_name, energy (ledger), name_family (from the energy type),
    detected_family (null without evidence), gas_votes, other_votes, agrees.
    """
    tallies = form_votes(documents).groupBy("file_id").agg(
        F.count(F.when(F.col("vote") > 0, 1)).alias("gas_votes"),
        F.count(F.when(F.col("vote") < 0, 1)).alias("other_votes"),
    )
    detected = (
        F.when(F.col("gas_votes") > F.col("other_votes"), F.lit("Gas"))
        .when(F.col("other_votes") > F.col("gas_votes"), F.lit("other"))
    )
    forms = documents.where(F.col("sheet_name").isin(*JANUARY_COLUMNS)).select("file_id").distinct()
    tallies = forms.join(tallies, "file_id", "left").na.fill(0, ["gas_votes", "other_votes"])
    files = ledger.select("file_id", "file_name", "energy")
    out = tallies.join(files, "file_id").select(
        "file_id", "file_name", "energy",
        F.when(F.col("energy") == "Gas", F.lit("Gas")).otherwise(F.lit("other")).alias("name_family"),
        detected.alias("detected_family"), "gas_votes", "other_votes",
    )
    return out.withColumn("agrees", F.col("detected_family") == F.col("name_family"))
