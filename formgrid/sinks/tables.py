"""Table appends that report what they wrote."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LoadResult:
    """Rows written by one append and where they went."""

    target_table: str
    row_count: int
    path: str | None


def append_table(df: DataFrame, path: str | None, target_table: str, format: str = "parquet",
                 options: dict[str, str] | None = None) -> LoadResult:
    """Append ``df`` to a table, creating it when missing.

    With a ``path``, ``format`` is any Spark writer format: ``parquet`` (default) and
    other file formats write that folder. Without a path the rows go to the catalog
    table ``target_table`` (``saveAsTable``). ``jdbc`` takes the connection in
    ``options`` (url, dbtable, user, ...) and appends at least once (a retried task can
    append its rows again). A rerun appends again. The row count is observed on the
    write itself, so the data is not read twice.
    """
    observed = Observation(f"load_{target_table}")
    writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").format(format)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if format == "jdbc":
        writer.save()
    elif path is None:
        writer.saveAsTable(target_table)
    else:
        writer.save(path)
    return LoadResult(target_table, int(observed.get["rows"]), path)


def metrics_frame(df: DataFrame, result: LoadResult) -> DataFrame:
    """One-row DataFrame (target_table, row_count) for a load result."""
    spark = df.sparkSession
    return spark.createDataFrame([(result.target_table, result.row_count)],
                                 "target_table string, row_count long")
