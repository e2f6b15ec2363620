"""Per-file ingestion outcomes and daily totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.dates import utc_date
from chargeloom.operators.gate import (
    FAILED,
    NO_CHARGES,
    READY,
    validate_deliveries,
    ready_files,
)
from chargeloom.operators.loads import with_charge_rows
from chargeloom.operators.unpivot import transform_mapped_rows, tall_charges
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.warehouse import SnapshotTable, Warehouse

_OUTCOME_COLUMNS = (
    "file_id BIGINT, file_name STRING, landed_at TIMESTAMP, outcome STRING, reason STRING,"
    " line_count BIGINT, charge_rows BIGINT"
)


def file_outcomes(deliveries: Deliveries, payer_prefixes: Sequence[str]) -> DataFrame:
    """Label each file 'ignored', 'failed', 'no_charges' or 'loaded', with reason and row counts."""
    validation_results = validate_deliveries(deliveries)
    ready = ready_files(validation_results)
    charges = transform_mapped_rows(
        tall_charges, deliveries.lines_of(ready), ready, payer_prefixes
    )
    files = with_charge_rows(deliveries.files, charges)
    line_counts = deliveries.lines.groupBy("file_id").count()
    for file_details in (
        validation_results.select("file_id", "status", "reason"),
        line_counts,
    ):
        files = join_unique(files, file_details, ["file_id"], "left")

    is_ignored = F.isnull("status")
    is_failed = F.col("status") == FAILED
    has_no_charges = (F.col("status") == READY) & (F.col("charge_rows") == 0)
    outcome = (
        F.when(is_ignored, "ignored")
        .when(is_failed, FAILED)
        .when(has_no_charges, "no_charges")
    )
    reason = (
        F.when(is_ignored, "Not a CSV file")
        .when(has_no_charges, NO_CHARGES)
        .otherwise(F.col("reason"))
    )
    return files.select(
        "file_id",
        "file_name",
        "landed_at",
        outcome.otherwise("loaded").alias("outcome"),
        reason.alias("reason"),
        F.zeroifnull("count").alias("line_count"),
        "charge_rows",
    )


def summarize_by_day(
    deliveries: Deliveries,
    payer_prefixes: Sequence[str],
    warehouse: Warehouse,
    table: str = "file_outcomes",
) -> DataFrame:
    """Write ``file_outcomes`` to ``table``, and return its totals per UTC day and outcome."""
    outcomes = SnapshotTable(warehouse, table, _OUTCOME_COLUMNS)
    outcomes.replace(file_outcomes(deliveries, payer_prefixes))
    return (
        outcomes.read()
        .groupBy(utc_date("landed_at").alias("landed_on"), "outcome")
        .agg(
            F.count("*").alias("file_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("charge_rows").alias("charge_rows"),
        )
    )
