"""Tables maintained incrementally from a stream of logged metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargeloom.operators.metadata import latest_metadata
from chargeloom.operators.reconcile import overdue_files
from chargeloom.scaling.checkpoints import checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup
from chargeloom.sources.tables import SCHEMAS
from chargeloom.sources.warehouse import (
    AppendTable,
    KeyedTable,
    Warehouse,
    append_atomically,
)
from chargeloom.streaming.runner import start_foreach_batch

_EVENT_COLUMNS = "source_file STRING, happened_at TIMESTAMP, is_load BOOLEAN"
_ALERT_COLUMNS = "source_file STRING, logged_at TIMESTAMP, next_loaded_at TIMESTAMP"


def start_current_metadata(
    metadata: DataFrame,
    warehouse: Warehouse,
    table: str = "current_metadata",
    watch: bool = False,
) -> StreamingQuery:
    """Upsert the latest row per file name into ``table``, ignoring older rows that arrive late."""
    current_table = KeyedTable(
        warehouse, table, SCHEMAS["hospital_metadata"], ["source_file"]
    )
    return start_foreach_batch(
        latest_metadata(metadata), current_table.folder, current_table.update, watch
    )


def start_overdue_alerts(
    metadata: DataFrame,
    charges: DataFrame,
    warehouse: Warehouse,
    table: str = "overdue_files",
    watch: bool = False,
) -> StreamingQuery:
    """Maintain alerts in ``table`` for logged files whose charges were not loaded within a day.

    A stream-stream join cannot retract an alert when charges arrive late. Instead, each file's log
    and load events are stored in ``<table>_events``, and each micro-batch recomputes the alerts for
    the files it references.
    """
    alerts_table = KeyedTable(warehouse, table, _ALERT_COLUMNS, ["source_file"])
    events_table = AppendTable(warehouse, f"{table}_events", _EVENT_COLUMNS)

    def process_batch(batch_df: DataFrame) -> None:
        append_atomically({events_table: batch_df})
        affected_files = checkpoint_and_measure(
            batch_df.select("source_file").distinct()
        )
        file_events = join_lookup(
            events_table.read(), affected_files, ["source_file"], "left_semi"
        ).distinct()
        alerts_table.update(overdue_files(file_events), emptied=affected_files.frame)

    logs = metadata.selectExpr(
        "source_file", "logged_at AS happened_at", "false AS is_load"
    )
    loads = charges.selectExpr(
        "source_file", "loaded_at AS happened_at", "true AS is_load"
    )
    events = (
        logs.unionByName(loads)
        .where("source_file IS NOT NULL")
        .groupBy(*logs.columns)
        .count()
    )
    return start_foreach_batch(events, alerts_table.folder, process_batch, watch)
