"""Session helpers: shared working folders and table loading.

Jobs that write state (ledger events, staged documents, facts, stream progress) need a
folder every executor can reach. formgrid takes it from the session's checkpoint
directory (``spark.checkpoint.dir``), which a cluster points at shared storage. Only a
local-mode session without such a setting gets a fresh folder under the system temp
directory, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a random subfolder to the folder it was given.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "formgrid needs a shared folder: set spark.checkpoint.dir to storage every "
            "executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="formgrid-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a stateful job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/formgrid/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))
