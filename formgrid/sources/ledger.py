"""The file ledger: one registration per ingested file plus its status events.

The ledger is append-only. Registrations carry file_id, file_name, hash and energy;
status changes (``Processing``, ``Success``, ``Failed``) are events ordered by ``seq``.
A file's current status is its latest event. Imported ledgers without events count as
registrations whose status is their own ``file_events`` at sequence 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ["file_id", "file_name", "hash", "file_events", "energy"]


def current_ledger(registrations: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """One row per file_id with its latest status.

    ``registrations`` has the ledger columns; ``events`` has file_id, file_events and
    seq. The latest event wins; without events the registration's status stands.
    """
    base = registrations.select(*LEDGER_COLUMNS)
    if events is None:
        return base
    latest = events.groupBy("file_id").agg(
        F.max_by("file_events", "seq").alias("latest_event")
    )
    return (
        base.join(latest, "file_id", "left")
        .withColumn("file_events", F.coalesce("latest_event", "file_events"))
        .select(*LEDGER_COLUMNS)
    )


def layout_family(energy: F.Column) -> F.Column:
    """Layout family of an energy type: 'Gas' exactly, else 'other' (also 'Unknown')."""
    return F.when(energy == "Gas", F.lit("Gas")).otherwise(F.lit("other"))
