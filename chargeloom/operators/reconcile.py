"""Reconcile archived, delivered, logged and loaded files."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.file_names import CSV_FILES, base_name, name_matches
from chargeloom.functions.text import trim
from chargeloom.operators.destinations import assign_unique_names
from chargeloom.scaling.checkpoints import Measured, checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.scaling.numbering import with_row_number, running_total


def logged_without_charges(metadata: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the trimmed ``source_file`` of metadata rows with no exact match in ``charges``."""
    loaded = checkpoint_and_measure(charges.select("source_file").distinct())
    logged = metadata.select("source_file").dropna()
    missing = join_lookup(logged, loaded, ["source_file"], "left_anti")
    return missing.select(trim("source_file").alias("source_file"))


def names_without_charges(metadata: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each normalized ``name_key`` with no charges, and its earliest logged file name."""
    name_key = F.lower(trim("source_file")).alias("name_key")
    earliest_name = F.min(F.struct("logged_at", "source_file"))["source_file"].alias(
        "source_file"
    )
    logged = metadata.dropna(subset="source_file").groupBy(name_key).agg(earliest_name)
    loaded = charges.select("source_file").distinct().select(name_key)
    return join_unique(logged, loaded, ["name_key"], "left_anti")


def index_archive(
    archive: DataFrame,
    patterns: tuple[str, ...] = CSV_FILES,
    carried: Sequence[str] = ("size_bytes",),
) -> DataFrame:
    """Deduplicate by lowercase name, keeping the minimum path and counting ``skipped_paths``."""
    return (
        _paths_with_name_key(archive, patterns, carried)
        .groupBy("name_key")
        .agg(
            F.min("file_path").alias("file_path"),
            *(F.min_by(name, "file_path").alias(name) for name in carried),
            (F.count("*") - 1).alias("skipped_paths"),
        )
    )


def duplicate_paths(
    archive: DataFrame, index: Measured, patterns: tuple[str, ...] = CSV_FILES
) -> DataFrame:
    """Return the duplicate paths dropped from ``index``, each with the ``kept_path`` chosen."""
    lookup = index.frame.where("skipped_paths > 0").selectExpr(
        "name_key", "file_path AS kept_path"
    )
    matched = join_lookup(
        _paths_with_name_key(archive, patterns), index.narrowed(lookup), ["name_key"]
    )
    return matched.where("file_path != kept_path")


def plan_recovery(missing: DataFrame, index: DataFrame, landed: DataFrame) -> DataFrame:
    """Map each missing file to its archive path and a target name not used by any landed file.

    ``request_no`` numbers duplicate requests for a name. ``status`` is 'copied' if the file is in
    the archive. Otherwise it is 'missing', and ``path`` falls back to the requested name.
    """
    # Duplicate requests are identical rows, so any unique sort key will do.
    with_ids = missing.select(
        "source_file", F.monotonically_increasing_id().alias("arrival")
    )
    requests = with_row_number(
        with_ids, ["source_file"], ["arrival"], "request_no"
    ).select("source_file", "request_no", F.lower("source_file").alias("name_key"))
    archive_paths = checkpoint_and_measure(
        index.selectExpr("name_key", "file_path AS source_path")
    )
    joined = checkpoint(join_lookup(requests, archive_paths, ["name_key"], "left"))

    target_folder = F.lit("").alias("target_folder")
    matched = joined.dropna(subset="source_path").select(
        "*", target_folder, base_name("source_path").alias("wanted_name")
    )
    existing = landed.select(target_folder, "file_name")
    copies = assign_unique_names(matched, ["source_file", "request_no"], existing)
    return copies.unionByName(
        joined.where("source_path IS NULL"), allowMissingColumns=True
    ).select(
        "source_file",
        "request_no",
        F.when(F.isnull("source_path"), "missing").otherwise("copied").alias("status"),
        "source_path",
        F.coalesce("free_name", "source_file").alias("path"),
    )


def file_states(
    archive: DataFrame, landed: DataFrame, metadata: DataFrame, charges: DataFrame
) -> DataFrame:
    """Return each normalized file name's row counts in the four tables and its pipeline state."""
    sources = {
        "archive_paths": _count_names(archive, base_name("file_path")),
        "deliveries": _count_names(landed, "file_name"),
        "metadata_rows": _count_names(metadata, "source_file"),
        "charge_rows": _count_names(charges, "source_file"),
    }
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (df.toDF("name", count_col) for count_col, df in sources.items()),
    )
    return (
        counts.dropna(subset="name")
        .groupBy(F.lower(trim("name")).alias("name_key"))
        .agg(
            *(F.sum(F.zeroifnull(count_col)).alias(count_col) for count_col in sources)
        )
        .withColumn("state", _file_state())
    )


def overdue_files(
    events: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return the log events that were not followed by a load within ``max_delay``.

    ``events`` are distinct rows of ``source_file``, ``happened_at`` and ``is_load``. A running
    count of loads lets each log event be matched to its next load with an equi-join.
    """
    is_load = F.col("is_load").cast("int")
    numbered = running_total(
        events, ["source_file"], ["happened_at", "is_load"], is_load, "loads"
    )
    logs = numbered.where("NOT is_load").selectExpr(
        "source_file", "loads + 1 AS load_no", "happened_at AS logged_at"
    )
    loads = numbered.where("is_load").selectExpr(
        "source_file", "loads AS load_no", "happened_at AS next_loaded_at"
    )
    delay_micros = F.unix_micros("next_loaded_at") - F.unix_micros("logged_at")
    return (
        join_lookup(
            logs, checkpoint_and_measure(loads), ["source_file", "load_no"], "left"
        )
        .where(
            F.isnull(delay_micros)
            | (delay_micros > max_delay // timedelta(microseconds=1))
        )
        .drop("load_no")
    )


def _paths_with_name_key(
    archive: DataFrame,
    patterns: tuple[str, ...],
    carried: Sequence[str] = ("size_bytes",),
) -> DataFrame:
    file_name = base_name("file_path")
    return archive.where(name_matches(file_name, patterns)).select(
        F.lower(file_name).alias("name_key"), "file_path", *carried
    )


def _count_names(df: DataFrame, name_col: ColumnOrName) -> DataFrame:
    return df.groupBy(name_col).count()


def _file_state() -> Column:
    is_loaded = F.col("charge_rows") > 0
    is_logged = F.col("metadata_rows") > 0
    return (
        F.when(is_loaded & is_logged, "loaded")
        .when(is_loaded, "loaded_unlogged")
        .when(is_logged, "logged_only")
        .when(F.col("deliveries") > 0, "waiting")
        .otherwise("archive_only")
    )
