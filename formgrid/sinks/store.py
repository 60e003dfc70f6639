"""A folder of Parquet tables written batch by batch, all or nothing per batch.

Parquet tables have no transactions, so each job run is a *batch* with an id. Every
table a batch writes is partitioned by ``batch_id`` and written with dynamic partition
overwrite, so replaying a batch replaces its own rows instead of adding to them. A row
in ``commits`` is written last; readers see only rows of committed batches. A crash
between writes therefore leaves rows nobody reads, and the replay overwrites them.

Tables: ``ledger`` (registrations), ``events`` (status changes), ``staged`` (sheet and
CSV documents), ``outcomes`` and ``rejects`` (per upload), ``sheet_report``, ``archive_log``, ``mm_bil``,
``mm_wechsel``, ``mengen_nv_blindstrom``, ``process_plans``, ``process_status``,
``publications`` (loads into other tables) and ``commits``. One writer per store is assumed.

A long-running stream adds a batch every few seconds, and jobs read what all of them left:
the ledger, its status events and the outcomes of uploads. ``snapshot`` writes these tables
anew as one batch, with a file's latest status event only, and names the batches it holds.
Later reads take the newest snapshot and the batches after it, so their number stays small.
The batches themselves are left in place.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "ledger": "file_id long, object_key string, uploaded_at timestamp, file_name string, "
              "hash string, energy string, file_events string",
    "events": "file_id long, file_events string, seq long",
    "staged": "staging_id long, file_id long, sheet_name string, time_created timestamp, json_data string",
    "outcomes": "object_key string, uploaded_at timestamp, file_name string, extension string, "
                "hash string, energy string, size_bytes long, reason string, outcome string, file_id long",
    "rejects": "path string, uploaded_at timestamp, reason string, sheet_name string",
    "sheet_report": "object_key string, uploaded_at timestamp, sheet_index int, "
                    "sheet_name string, status string, cells long, reason string",
    "archive_log": "source string, uploaded_at timestamp, archive_path string, hash string, verified boolean",
    "mm_bil": "staging_id long, file_data_id long, `jähr` string, monat string, key_data string, value_data double",
    "mm_wechsel": "staging_id long, file_data_id long, `jähr` string, monat string, key_data string, value_data double",
    "mengen_nv_blindstrom": "staging_id long, ckey string, ebene string, ebene_titel string, "
                            "endverbraucher_wv string, einspeiser string, pumpspeicher string, "
                            "kommentar string, file_id long",
    "process_plans": "file_id long",
    "process_status": "file_id long, status string, bil_rows long, wechsel_rows long, tariff_rows long",
    "publications": "target_table string, row_count long",
    "commits": "kind string, committed_at timestamp",
    "snapshots": "held_batch string, taken long",
}

# What later batches read of earlier ones, and how many batches may follow a snapshot.
STATE_TABLES = ("ledger", "events", "outcomes", "sheet_report")
BATCHES_PER_SNAPSHOT = 20


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that starts no Python worker, unlike one made of Python rows."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class Store:
    """Batch-atomic Parquet tables under one folder (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(SCHEMAS[table] + ", batch_id string")

    def read_all(self, table: str) -> DataFrame:
        """Every row of a table, committed or not (for replays of the same batch)."""
        if not _exists(self.spark, self.path(table)):
            return _no_rows(self.spark, self._schema(table))
        return self.spark.read.schema(self._schema(table)).parquet(self.path(table))

    def committed_batches(self) -> DataFrame:
        return self.read_all("commits").select("batch_id", "kind")

    def _batch_names(self, table: str) -> set[str]:
        """Batches that wrote to a table, by its folder's listing alone, as folders spell them."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return {n.removeprefix("batch_id=") for n in names if n.startswith("batch_id=")}

    def _read_batches(self, table: str, batches: set[str]) -> DataFrame:
        paths = [f"{self.path(table)}/batch_id={b}" for b in batches & self._batch_names(table)]
        if not paths:
            return _no_rows(self.spark, self._schema(table))
        return self.spark.read.schema(self._schema(table)).option("basePath", self.path(table)).parquet(*sorted(paths))

    def _newest_snapshot(self) -> tuple[str | None, set[str]]:
        """The newest complete snapshot and the batches that it holds."""
        names = sorted(self._batch_names("snapshots"))
        if not names:
            return None, set()
        return names[-1], {r.held_batch for r in self._read_batches("snapshots", {names[-1]}).collect()}

    def snapshot(self, every: int = BATCHES_PER_SNAPSHOT) -> bool:
        """Write the state of all committed batches as one, if ``every`` or more are not yet in a
        snapshot; says whether it did.

        The list of held batches is written last, so a snapshot that was cut short is not used.
        """
        last, held = self._newest_snapshot()
        batches = self._batch_names("commits")
        if len(batches - held) < every:
            return False
        number = int(last.rsplit("-", 1)[1]) + 1 if last else 1
        name = f"snapshot-{number:012d}"
        state = {table: self.read(table) for table in STATE_TABLES}
        latest = F.max(F.struct("seq", "file_events")).alias("latest")
        state["events"] = state["events"].groupBy("file_id").agg(latest).select(
            "file_id", "latest.file_events", "latest.seq")
        self.write_all(state, name)
        rows = [(batch, number) for batch in sorted(batches)]
        self.write("snapshots", self.spark.createDataFrame(rows, SCHEMAS["snapshots"]).coalesce(1), name)
        return True

    def is_committed(self, batch_id: str) -> bool:
        return self.read_all("commits").where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def read(self, table: str) -> DataFrame:
        """Rows of committed batches only."""
        if table in STATE_TABLES:
            newest, held = self._newest_snapshot()
            if newest:
                return self._read_batches(table, {newest} | (self._batch_names("commits") - held))
        rows = self.read_all(table)
        return rows.join(F.broadcast(self.committed_batches().select("batch_id").distinct()),
                         "batch_id", "left_semi")

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        return self.read_all(table).where(F.col("batch_id") == batch_id)

    def write(self, table: str, rows: DataFrame, batch_id: str) -> None:
        """Replace this batch's rows of ``table`` (dynamic partition overwrite)."""
        columns = [f.name for f in StructType.fromDDL(SCHEMAS[table]).fields]
        (
            rows.select(*[F.col(f"`{c}`") for c in columns])
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path(table))
        )

    def write_all(self, tables: dict[str, DataFrame], batch_id: str) -> None:
        """Write several tables of one batch as concurrent Spark jobs.

        The writes are independent; running them side by side keeps the cluster busy
        while a small table waits for its last task. Any failure is raised after all
        writes finished, before the caller can commit.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            futures = [pool.submit(self.write, t, rows, batch_id) for t, rows in tables.items()]
            for future in futures:
                future.result()

    def commit(self, batch_id: str, kind: str) -> None:
        """Mark a batch committed; written after all of its other rows."""
        marker = self.spark.range(1).select(F.lit(kind).alias("kind"), F.current_timestamp().alias("committed_at"))
        self.write("commits", marker, batch_id)

    def next_seq(self) -> int:
        """Sequence number for status events: microseconds since the epoch, but always
        beyond the committed ones, whatever the clock says."""
        last = self.read("events").agg(F.max("seq")).first()[0] or 0
        return max(last + 1, time.time_ns() // 1000)
