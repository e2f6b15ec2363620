"""File validation: check that each file starts with two metadata records and a tabular header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import METADATA_FIELDS
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.functions.file_names import CSV_FILES
from chargeloom.functions.text import matches, trim
from chargeloom.operators.heads import (
    HEADER_RECORD_NO,
    read_heads,
    record_cells,
    with_header,
)
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from chargeloom.sources.deliveries import Deliveries

READY = "ready"
FAILED = "failed"

NO_CHARGES = "No row has a CPT code and a standard charge"

# Cell values that identify the metadata key record and the header record, respectively.
METADATA_KEYS = (*METADATA_FIELDS, "license_number|fl")
TABULAR_HINTS = (
    "description",
    "code",
    "code|1",
    "standard_charge|gross",
    "payer_name",
    "plan_name",
    "setting",
)
MIN_METADATA_KEYS = 3
MIN_TABULAR_HINTS = 2

# Longer cells are treated as free text rather than column names.
MAX_NAME_LENGTH = 200

SHAPE_COLUMNS = (
    "metadata_keys",
    "tabular_hints",
    "header_like",
    "first_metadata_like",
    "second_metadata_like",
)


def preamble_features(heads: DataFrame) -> DataFrame:
    """Return the validation features for every file with at least three records."""
    complete_heads = heads.where(F.size("records") >= HEADER_RECORD_NO)
    return _with_preamble_features(complete_heads).select("file_id", *SHAPE_COLUMNS)


def validate_files(heads: DataFrame) -> DataFrame:
    """Validate each file's layout, adding ``status`` ('ready' or 'failed') and ``reason``."""
    line_count = F.aggregate(
        "records.line_count", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    too_few_lines = F.format_string(
        "Insufficient lines (%d); need at least 3", line_count
    )
    too_few_records = F.format_string(
        "Could not parse 3 rows with dialect (%s)", "delimiter"
    )
    has_known_cells = (F.col("metadata_keys") >= MIN_METADATA_KEYS) & (
        F.col("tabular_hints") >= MIN_TABULAR_HINTS
    )
    reason = (
        F.when(line_count < HEADER_RECORD_NO, too_few_lines)
        .when(F.size("records") < HEADER_RECORD_NO, too_few_records)
        .when(has_known_cells, "OK (metadata-table layout detected)")
        .when(~F.col("header_like"), "Third row does not look like a tabular header")
        .when(F.col("first_metadata_like"), "OK")
        .when(F.col("second_metadata_like"), "row 1 not metadata-like")
        .otherwise("row 1 not metadata-like; row 2 not metadata-like")
    )
    return with_validation_status(_with_preamble_features(heads), reason).drop(
        *SHAPE_COLUMNS
    )


def validate_header_present(files: DataFrame) -> DataFrame:
    """Return validation results for files that only need to have a ``header``."""
    return with_validation_status(
        files, F.when(F.isnull("header"), "No header record").otherwise("OK")
    )


def with_validation_status(files: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason`` (read errors take precedence) and ``status``, 'ready' if it starts with OK."""
    status = F.when(F.col("reason").startswith("OK"), READY).otherwise(FAILED)
    return files.withColumn("reason", F.coalesce("read_error", reason)).withColumn(
        "status", status
    )


def materialize_validation_results(
    results: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint the validation results and return them with the file count per status."""
    counts = {
        status: F.count_if(F.col("status") == status) for status in (READY, FAILED)
    }
    return checkpoint_with_metrics(results, **counts)


def validate_deliveries(
    deliveries: Deliveries, patterns: tuple[str, ...] = CSV_FILES
) -> DataFrame:
    """Return the heads and validation results of deliveries whose names match ``patterns``."""
    return checkpoint(validate_files(read_heads(deliveries.named(patterns))))


def ready_files(results: DataFrame) -> DataFrame:
    """Return the files that passed validation, with ``header`` and ``header_record_no``."""
    return with_header(results.where(F.col("status") == READY))


def failed_files(results: DataFrame) -> DataFrame:
    """Return the files that failed validation."""
    return results.where(F.col("status") == FAILED)


def _with_preamble_features(heads: DataFrame) -> DataFrame:
    record_cols = ("first_cells", "second_cells", "third_cells")
    trimmed = {
        name: F.transform(record_cells(i), trim)
        for i, name in enumerate(record_cols, 1)
    }
    first, second, third = map(F.col, record_cols)
    features = {
        "metadata_keys": _count_known(first, METADATA_KEYS),
        "tabular_hints": _count_known(third, TABULAR_HINTS),
        "header_like": _is_header_like(third),
        "first_metadata_like": _is_metadata_like(first, F.size(third)),
        "second_metadata_like": _is_metadata_like(second, F.size(third)),
    }
    return with_columns_once(heads, **trimmed).withColumns(features).drop(*record_cols)


def _count_known(cells: Column, known_values: tuple[str, ...]) -> Column:
    return F.size(
        F.array_intersect(F.transform(cells, F.lower), F.lit(list(known_values)))
    )


def _has_long_text(cells: Column) -> Column:
    return F.exists(cells, lambda cell: F.length(cell) > MAX_NAME_LENGTH)


def _is_header_like(cells: Column) -> Column:
    half = F.size(cells) / 2
    num_text = F.size(F.filter(cells, lambda cell: cell.rlike(r"[\p{L}_]")))
    num_numeric = F.size(F.filter(cells, lambda cell: matches(cell, "[0-9.+-]++")))
    return (
        (half >= 1)
        & ~_has_long_text(cells)
        & (num_text >= F.floor(half))
        & (num_numeric < half)
    )


def _is_metadata_like(cells: Column, header_width: Column) -> Column:
    width = F.size(cells)
    width_differs = (header_width >= 2) & (
        F.abs(width - header_width) >= F.floor(header_width / 2)
    )
    return (width == 1) | _has_long_text(cells) | width_differs
