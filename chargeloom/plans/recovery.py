"""Find files that were logged but never loaded, and restore them from the archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.operators import reconcile
from chargeloom.reporting import log_metrics
from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.sources.archive import Archive
from chargeloom.sources.csv_export import write_csv
from chargeloom.sources.file_systems import INTERNAL_DIR
from chargeloom.sources.hadoop import HadoopPath
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.plain_files import copy_files

_STATUSES = ("copied", "missing", "error")


def report_missing_files(
    metadata: DataFrame,
    charges: DataFrame,
    archive: DataFrame,
    landed: DataFrame,
    reports: str,
) -> DataFrame:
    """Build a recovery plan from file listings only and write it to ``reports``."""
    missing = reconcile.logged_without_charges(metadata, charges)
    plan = reconcile.plan_recovery(missing, reconcile.index_archive(archive), landed)
    return _write_report(plan, reports)


def restore_missing_files(
    metadata: DataFrame,
    charges: DataFrame,
    archive: Archive,
    landing: str,
    reports: str,
    *,
    dry_run: bool = False,
    move: bool = False,
    landed_before: DataFrame | None = None,
) -> DataFrame:
    """Copy missing files from ``archive`` to the ``landing`` folder and report each file's status.

    Each copy gets a name that collides with neither the folder's files nor any ``file_name`` in
    ``landed_before``. Copies are read back to compute ``copied_bytes`` and ``sha256``; failures get
    the status 'error'. Completed requests are recorded in the folder, so later runs skip them.

    With ``dry_run``, only the report is written. With ``move``, files are removed from the archive.
    """
    spark = metadata.sparkSession
    restore_log_path = f"{landing}/{INTERNAL_DIR}/restored"
    landed = LandingFolder(spark, landing).list_files().select("file_name")
    if landed_before is not None:
        landed = landed.union(landed_before.select("file_name"))
    missing = reconcile.logged_without_charges(metadata, charges)
    if HadoopPath(spark, restore_log_path).exists():
        restored = (
            spark.read.schema("source_file STRING").parquet(restore_log_path).distinct()
        )
        missing = join_lookup(
            missing, checkpoint_and_measure(restored), ["source_file"], "left_anti"
        )
    index = checkpoint_and_measure(
        reconcile.index_archive(archive.listing, carried=["stored_as"])
    )
    plan = reconcile.plan_recovery(missing, index.frame, checkpoint(landed))
    if dry_run:
        return _write_report(plan, reports)

    sources = index.frame.select(
        F.col("file_path").alias("source_path"), archive.location
    )
    path_lookup = index.narrowed(sources.toDF("source_path", "file_path"))
    outcomes = _restore_files(
        join_lookup(plan, path_lookup, ["source_path"], "left"), landing, move
    )
    copied = outcomes.where("status = 'copied'").select(
        "source_file", "source_path", "path"
    )
    if not copied.isEmpty():
        copied.write.parquet(restore_log_path, mode="append")
    return _write_report(
        outcomes.select(*plan.columns, "copied_bytes", "sha256", "error"), reports
    )


def report_archive_index(archive: DataFrame, reports: str) -> DataFrame:
    """Index the archive by file name and write skipped duplicate paths to a timestamped report."""
    skipped = F.coalesce(F.sum("skipped_paths"), F.lit(0))
    index = checkpoint_and_measure(reconcile.index_archive(archive), skipped=skipped)
    if index.metrics["skipped"]:
        write_csv(
            reconcile.duplicate_paths(archive, index),
            _timestamped_path(reports, "duplicate_paths"),
        )
    log_metrics("Archive index", {"names": index.rows, **index.metrics})
    return index.frame


def _restore_files(plan: DataFrame, landing: str, move: bool) -> DataFrame:
    requests = checkpoint(plan.withColumn("file_id", F.monotonically_increasing_id()))
    to_restore = requests.where("status = 'copied'").withColumnRenamed(
        "path", "destination"
    )
    if move:
        # When requests share a source file, move it for the last one after copying it for the rest.
        last_ids = (
            to_restore.groupBy("file_path")
            .agg(F.max("file_id").alias("file_id"))
            .select("file_id")
        )
        to_copy, to_move = (
            join_unique(to_restore, last_ids, ["file_id"], how)
            for how in ("anti", "semi")
        )
        results = copy_files(to_copy, landing, verify=True).frame.union(
            copy_files(to_move, landing, verify=True, move=True).frame
        )
    else:
        results = copy_files(to_restore, landing, verify=True).frame
    status = F.when(F.isnull("write_error"), F.col("status")).otherwise("error")
    outcomes = join_unique(requests, results, ["file_id"], "left").withColumn(
        "status", status
    )
    return checkpoint(outcomes.withColumnRenamed("write_error", "error"))


def _write_report(outcomes: DataFrame, reports: str) -> DataFrame:
    """Log the count per status and write the outcomes, if any, to a CSV report."""
    checkpointed, counts = checkpoint_with_metrics(
        outcomes,
        **{status: F.count_if(F.col("status") == status) for status in _STATUSES},
    )
    if any(counts.values()):
        report_rows = checkpointed.select(
            "status", "path", *checkpointed.drop("status", "path").columns
        )
        write_csv(report_rows, _timestamped_path(reports, "missing_files"))
    log_metrics("Recovery", counts)
    return checkpointed


def _timestamped_path(folder: str, prefix: str) -> str:
    return f"{folder}/{prefix}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}.csv"
