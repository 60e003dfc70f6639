"""Consecutive ids in a total order, computed in parallel.

Ledger ids must be unique, larger than every existing id and the same when a batch is
replayed. A global ``row_number()`` window would pull every row into one task, so ids
are assigned the way ``zipWithIndex`` does it: rows are range-partitioned and sorted by
the order columns, each partition counts its rows, the (tiny, one row per partition)
counts are turned into starting offsets, and every row adds its position within its
partition. The sorted rows are checkpointed to the shared checkpoint folder first, so
partition numbers and positions cannot change between the counting and the numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formgrid.session import checkpoint_root


def next_id(df: DataFrame, column: str) -> int:
    """One more than the largest value of ``column`` (1 for an empty table)."""
    top = df.agg(F.max(column)).first()[0]
    return 1 if top is None else int(top) + 1


def assign_ids(df: DataFrame, order_by: list[str], start: int, id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the order of ``order_by`` (a total order)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id() is (partition index << 33) + position in partition.
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    offsets = offsets.withColumn("_start", F.lit(int(start)).cast("long"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, F.col("_start") + F.col("_offset") + F.col("_pos")).drop(
        "_part", "_pos", "_offset", "_start"
    )
