"""Backfill missing files into a charges table directly from the archive."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.file_names import ALL_FILES
from chargeloom.operators import gate, reconcile
from chargeloom.plans.folder_job import finished
from chargeloom.plans.isolation import run_with_fault_isolation
from chargeloom.plans.redelivery import ReplaceableCharges, extract_version_charges
from chargeloom.reporting import log_metrics
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from chargeloom.scaling.joins import join_unique
from chargeloom.session import create_local_df
from chargeloom.sources.archive import Archive
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.landing import iter_file_groups

_OUTCOMES = ("loaded", "no_charges", "failed", "unreadable", "missing")


def backfill(
    target: ReplaceableCharges,
    metadata: DataFrame,
    archive: Archive,
    payer_prefixes: Sequence[str],
) -> DataFrame:
    """Load each logged file that has no charges exactly once, under its first logged name.

    Names are trimmed and compared case-insensitively. Returns one row per ``name_key`` with that
    name, the archive ``source_path``, the ``outcome``, the validation ``reason``, and the file's
    ``charge_rows`` and ``code_count`` in ``target`` after the load.
    """
    missing_names = reconcile.names_without_charges(metadata, target.read())
    archive_paths = reconcile.index_archive(
        archive.listing, carried=["stored_as"]
    ).selectExpr("name_key", "file_path AS source_path", "stored_as")
    requests = checkpoint(
        join_unique(missing_names, archive_paths, ["name_key"], "left")
    )
    files = requests.where("source_path IS NOT NULL").selectExpr(
        "*",
        "xxhash64(name_key) AS file_id",
        "source_file AS file_name",
        "now() AS landed_at",
    )

    def load_batch(batch: Deliveries) -> DataFrame:
        validation_results = gate.validate_deliveries(batch, ALL_FILES)
        valid_files = gate.ready_files(validation_results)
        written = target.append(
            extract_version_charges(
                batch.lines_of(valid_files), valid_files, payer_prefixes
            )
        )
        counts = written.groupBy("source_file").agg(
            F.count("*").alias("charge_rows"),
            F.count_distinct("code").alias("code_count"),
        )
        statuses = finished(validation_results).select(
            "source_file", "status", "reason"
        )
        return join_unique(statuses, counts, ["source_file"], "left")

    groups = iter_file_groups(archive.present(files))
    batch_results = (
        result
        for group in groups
        for result in run_with_fault_isolation(group, load_batch)
    )
    schema = "source_file STRING, status STRING, reason STRING, charge_rows LONG, code_count LONG"
    results = reduce(
        DataFrame.unionByName,
        batch_results,
        create_local_df(metadata.sparkSession, [], schema),
    )
    return _report_outcomes(
        join_unique(requests, results, ["source_file"], "left").fillna(0)
    )


def _report_outcomes(results: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.isnull("source_path"), "missing")
        .when(F.isnull("status"), "unreadable")
        .when(F.col("status") == gate.FAILED, "failed")
        .when(F.col("charge_rows") == 0, "no_charges")
        .otherwise("loaded")
    )
    id_cols = ("name_key", "source_file", "source_path")
    report, counts = checkpoint_with_metrics(
        results.select(
            *id_cols, outcome.alias("outcome"), "reason", "charge_rows", "code_count"
        ),
        **{name: F.count_if(F.col("outcome") == name) for name in _OUTCOMES},
    )
    log_metrics("Backfill", counts)
    return report
