"""Queries on the delivered files: their formats, records, headers and unpivoted rows."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargeloom.functions.file_names import CSV_FILES, DELIMITED_FILES
from chargeloom.operators import (
    formats,
    gate,
    headers,
    layouts,
    metadata,
    repair,
    unpivot,
)
from chargeloom.operators.heads import preview_cells, read_heads
from chargeloom.operators.inventory import build_inventory
from chargeloom.operators.records import parse_records
from chargeloom.plans import rewriting, run_summary
from chargeloom.session import new_scratch_path
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.tables import InputTables
from chargeloom.sources.warehouse import Warehouse

PREVIEW_RECORDS = 5


def inventory_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each delimited file with its size and the first file with identical content."""
    return build_inventory(_read_deliveries(spark, data_dir).named(DELIMITED_FILES))


def detect_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each file is UTF-8 or Windows-1252 from its full contents."""
    return formats.detect_encodings(_read_deliveries(spark, data_dir))


def detect_file_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter and how consistently its first lines use it."""
    file_formats = formats.read_openings(_read_deliveries(spark, data_dir))
    return file_formats.select("file_id", "delimiter", "agreeing_lines", "usual_count")


def parse_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every file's non-blank records, numbered and split into cells."""
    deliveries = _read_deliveries(spark, data_dir)
    return parse_records(deliveries.lines, read_heads(deliveries, count=0))


def preview_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each file, one row per cell."""
    return preview_cells(read_heads(_read_deliveries(spark, data_dir), PREVIEW_RECORDS))


def check_preamble_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each file's first three records resemble metadata and a header."""
    return gate.preamble_features(read_heads(_read_deliveries(spark, data_dir)))


def detect_header_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each file's header is its first or third record."""
    header_positions = headers.locate_headers(
        read_heads(_read_deliveries(spark, data_dir))
    )
    return header_positions.select("file_id", "first_score", "third_score", "skip_rows")


def map_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each metadata key variant to its standard field."""
    return metadata.map_keys(read_heads(_read_deliveries(spark, data_dir), count=1))


def strip_preamble_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each ready file's header and data rows, resized to the header's width."""
    deliveries = _read_deliveries(spark, data_dir).named(CSV_FILES)
    return rewriting.write_repaired_files(
        deliveries, new_scratch_path(spark, "repaired")
    )


def count_row_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each ready file that are too long, too short or empty."""
    tables = InputTables(spark, data_dir)
    return repair.count_repairs(tables["file_lines"], _ready_files(tables))


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column of each ready file with its standard name and whether it is kept."""
    ready = _ready_files(InputTables(spark, data_dir))
    return headers.standardize_names(headers.header_columns(ready))


def standardize_file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite ready files with standard column names and no notes columns; return the rows."""
    deliveries = _read_deliveries(spark, data_dir).named(CSV_FILES)
    return rewriting.write_standardized_files(
        deliveries, new_scratch_path(spark, "standardized")
    )


def clean_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip padding, commas and percent signs from the standardized data rows."""
    tables = InputTables(spark, data_dir)
    rows = headers.standardized_tables(tables["file_lines"], _ready_files(tables))
    return repair.strip_number_marks(rows.where("row_no > 0")).drop(
        "file_name", "repaired"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added or removed between consecutive ready deliveries of a file name."""
    return headers.header_changes(_ready_files(InputTables(spark, data_dir)))


def normalize_layout_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each header cell for layout classification."""
    return layouts.normalize_headers(_delimited_heads(InputTables(spark, data_dir)))


def fuzzy_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct header name to the closest standard name."""
    return layouts.match_headers(normalize_layout_headers(spark, data_dir))


def detect_payer_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of payer-specific columns in each file's header."""
    heads = _delimited_heads(InputTables(spark, data_dir))
    return layouts.payer_column_groups(layouts.mapped_headers(heads))


def map_charge_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column of a ready file to its charge field and its code family or payer."""
    return headers.standard_charge_fields(_ready_files(InputTables(spark, data_dir)))


def split_payer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the combined payer/plan labels in wide-format headers into payer and plan."""
    prefixes = InputTables(spark, data_dir).payer_prefixes()
    return unpivot.split_payer_texts(map_charge_columns(spark, data_dir), prefixes)


def unpivot_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per data row and numbered pair of code columns."""
    tables = InputTables(spark, data_dir)
    return _transform_rows(unpivot.unpivot_codes, tables, _ready_files(tables))


def unpivot_payer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per data row and payer plan."""
    tables = InputTables(spark, data_dir)
    return _transform_rows(unpivot.unpivot_payers, tables, _ready_files(tables))


def count_load_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ready file, the unpivoted rows that are loaded and those dropped by each rule."""
    tables = InputTables(spark, data_dir)
    ready = _ready_files(tables)
    return _transform_rows(partial(unpivot.count_drops, files=ready), tables, ready)


def find_unmapped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unmapped column names that a load ignores, such as misspelled ones."""
    return headers.unmapped_names(_ready_files(InputTables(spark, data_dir)))


def count_code_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the code types in ready files and identify CPT spellings that a load skips."""
    tables = InputTables(spark, data_dir)
    return _transform_rows(unpivot.count_code_types, tables, _ready_files(tables))


def summarize_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per day by ingestion outcome: ignored, failed, no charges or loaded."""
    tables = InputTables(spark, data_dir)
    return run_summary.summarize_by_day(
        tables.deliveries(), tables.payer_prefixes(), Warehouse.scratch(spark)
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return InputTables(spark, data_dir).deliveries()


def _ready_files(tables: InputTables) -> DataFrame:
    return gate.ready_files(gate.validate_deliveries(tables.deliveries()))


def _delimited_heads(tables: InputTables) -> DataFrame:
    return read_heads(tables.deliveries().named(DELIMITED_FILES))


def _transform_rows(
    transform: Callable, tables: InputTables, ready: DataFrame
) -> DataFrame:
    return unpivot.transform_mapped_rows(
        transform, tables["file_lines"], ready, tables.payer_prefixes()
    )
