"""Route files from a landing folder into one folder per layout."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.operators.heads import read_heads
from chargeloom.operators.layouts import (
    DEFAULT_MATCHING,
    HeaderMatching,
    classify_layouts,
    plan_routes,
)
from chargeloom.plans.isolation import run_with_fault_isolation
from chargeloom.reporting import log_metrics
from chargeloom.scaling.checkpoints import checkpoint_with_metrics
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.csv_export import write_csv
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.plain_files import copy_files, replacing_output


def route_by_layout(
    folder: LandingFolder,
    output: str,
    dry_run: bool = False,
    matching: HeaderMatching = DEFAULT_MATCHING,
) -> DataFrame:
    """Copy each recognized file to ``<layout>/<name>`` in ``output``, overwriting earlier output.

    Files that match no layout or fail to copy are left in place and listed under ``held``.
    Return each file's layout and destination. With ``dry_run``, no output is written.
    """
    heads = run_with_fault_isolation(
        folder.read(), lambda batch: read_heads(batch, matching.preamble + 1)
    )
    classified = classify_layouts(reduce(DataFrame.unionByName, heads), matching).drop(
        "records"
    )
    routes, counts = checkpoint_with_metrics(
        plan_routes(classified), files=F.count("*"), routed=F.count("destination")
    )
    routed_count = (
        counts["routed"] if dry_run else counts["routed"] - _copy(routes, output)
    )
    log_metrics(
        "Routing",
        {
            "routed": routed_count,
            "held": counts["files"] - routed_count,
            "dry_run": dry_run,
        },
    )
    return routes


def _copy(routes: DataFrame, output: str) -> int:
    """Copy routed files, report the rest, and return the number of failed copies."""
    reason = F.coalesce(
        "write_error", "read_error", F.when(F.isnull("layout"), "No layout fits")
    )
    with replacing_output(routes.sparkSession, output) as version_dir:
        copy_results = copy_files(routes.where("destination IS NOT NULL"), version_dir)
        outcomes = join_unique(routes, copy_results.frame, ["file_id"], "left")
        unrouted = outcomes.select(
            "file_id", "file_path", reason.alias("reason")
        ).dropna()
        write_csv(unrouted, f"{version_dir}/held")
    return copy_results.metrics["failed"]
