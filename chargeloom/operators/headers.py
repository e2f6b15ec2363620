"""Detect file headers, standardize column names and map them to charge fields.

A header is a single record, so windows and arrays over a file's columns are bounded by row size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.functions import headers as names
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.operators.heads import (
    HEADER_RECORD_NO,
    PREAMBLE_RECORDS,
    read_heads,
    record_cells,
    with_header,
)
from chargeloom.operators.records import align_blocks, parse_records
from chargeloom.operators.repair import file_tables
from chargeloom.scaling.joins import join_unique, spread
from chargeloom.scaling.numbering import with_previous
from chargeloom.sources.deliveries import Deliveries


def locate_headers(heads: DataFrame) -> DataFrame:
    """Select each file's first or third record as its header, based on their header scores.

    Adds ``first_score``, ``third_score``, ``skip_rows``, ``header_record_no`` and ``header``,
    which is null if the selected record does not exist.
    """
    scored = with_columns_once(
        heads,
        first_score=names.header_score(record_cells(1)),
        third_score=names.header_score(record_cells(HEADER_RECORD_NO)),
    )
    skip_rows = F.when(
        F.col("third_score") >= F.col("first_score"), PREAMBLE_RECORDS
    ).otherwise(0)
    header_exprs = {
        "skip_rows": skip_rows,
        "header_record_no": skip_rows + 1,
        "header": F.get("records", skip_rows)["cells"],
    }
    return scored.withColumns(header_exprs).drop("records")


def find_headers(deliveries: Deliveries, skip_rows: int | None = None) -> DataFrame:
    """Return the files with their ``header`` (null if not found) and ``header_record_no``.

    The header follows the first ``skip_rows`` records. If ``skip_rows`` is None, it is the first
    record anywhere in the file that names both a code type and a standard charge.
    """
    if skip_rows is not None:
        if skip_rows < 0:
            raise ValueError("A preamble cannot have fewer than 0 records.")
        return with_header(read_heads(deliveries, skip_rows + 1), skip_rows)
    files = read_heads(deliveries, 0).drop("records")
    readable_files = files.where("read_error IS NULL")
    headers = (
        parse_records(deliveries.lines_of(readable_files), readable_files)
        .where(names.is_charge_header(F.col("cells")))
        .groupBy("file_id")
        .agg(
            F.min_by("cells", "record_no").alias("header"),
            F.min("record_no").alias("header_record_no"),
        )
    )
    return join_unique(files, headers, ["file_id"], "left")


def header_columns(files: DataFrame) -> DataFrame:
    """Explode each header into rows of ``file_id``, ``column_no`` (1-based) and ``raw_header``.

    The result is partitioned by file, and all downstream column steps reuse that partitioning.
    """
    return (
        spread(files.select("file_id", "header"), "file_id")
        .select("file_id", F.posexplode("header").alias("place", "raw_header"))
        .selectExpr("file_id", "place + 1 AS column_no", "raw_header")
    )


def standardize_names(columns: DataFrame) -> DataFrame:
    """Add ``standard_name`` and a ``kept`` flag, which is false for notes and duplicate names."""
    name_window = Window.partitionBy("file_id", "standard_name").orderBy("column_no")
    return (
        columns.withColumn("plain", names.plain_header("raw_header"))
        .withColumn("standard_name", names.standard_name(F.col("plain")))
        .withColumn(
            "kept",
            F.isnotnull("standard_name") & (F.row_number().over(name_window) == 1),
        )
        .drop("plain")
    )


def map_charge_fields(columns: DataFrame, name_col: str) -> DataFrame:
    """Map columns to charge fields by the names in ``name_col``, dropping unmapped columns.

    ``group_key`` is a code family number, a payer-and-plan string, or null. If several columns
    map to the same field and group, the first is used.
    """
    normalized = columns.withColumn("tidy", names.tidy_name(name_col))
    return (
        with_columns_once(
            normalized,
            charge_field=names.charge_field("tidy"),
            group_key=names.group_key("tidy"),
        )
        .where("charge_field IS NOT NULL")
        .groupBy("file_id", "charge_field", "group_key")
        .agg(F.min("column_no").alias("column_no"))
        .select("file_id", "column_no", "charge_field", "group_key")
    )


def standard_charge_fields(files: DataFrame) -> DataFrame:
    """Apply ``map_charge_fields`` to the standardized column names."""
    return map_charge_fields(standardize_names(header_columns(files)), "standard_name")


def raw_charge_fields(files: DataFrame) -> DataFrame:
    """Apply ``map_charge_fields`` to the raw column names."""
    return map_charge_fields(header_columns(files), "raw_header")


def unmapped_names(files: DataFrame) -> DataFrame:
    """Return each kept standard name with no charge field, its file count and an example file."""
    kept_cols = standardize_names(header_columns(files)).where("kept")
    return (
        join_unique(
            kept_cols,
            standard_charge_fields(files),
            ["file_id", "column_no"],
            "left_anti",
        )
        .groupBy("standard_name")
        .agg(
            F.count("*").alias("file_count"), F.min("file_id").alias("example_file_id")
        )
    )


def standardized_tables(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``file_tables`` with only the kept columns, using their standardized names."""
    kept_cells = F.transform(
        "kept_columns", lambda column_no: F.element_at("cells", column_no)
    )
    blocks = align_blocks(lines, files)
    return file_tables(
        blocks, _with_kept_columns(files), F.col("kept_names"), kept_cells
    )


def header_changes(files: DataFrame) -> DataFrame:
    """Report schema drift: standard names added or removed since a file's previous version."""
    versions = _with_kept_columns(files).select(
        "file_id", "file_name", "landed_at", "kept_names"
    )
    version_pairs = with_previous(
        versions, ["file_name"], ["landed_at", "file_id"], ["file_id", "kept_names"]
    )
    current_col = "kept_names"
    previous_col = "previous_kept_names"
    return version_pairs.select(
        "file_id",
        "previous_file_id",
        "file_name",
        F.sort_array(F.array_except(current_col, previous_col)).alias("added_columns"),
        F.sort_array(F.array_except(previous_col, current_col)).alias(
            "removed_columns"
        ),
        F.size(F.array_intersect(current_col, previous_col)).alias("shared_columns"),
    )


def _with_kept_columns(files: DataFrame) -> DataFrame:
    """Add the positions (``kept_columns``) and names (``kept_names``) of the kept columns."""
    column_struct = F.when(F.col("kept"), F.struct("column_no", "standard_name"))
    columns_by_file = (
        standardize_names(header_columns(files))
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(column_struct)).alias("kept"))
        .selectExpr(
            "file_id",
            "kept.column_no AS kept_columns",
            "kept.standard_name AS kept_names",
        )
    )
    return join_unique(files, columns_by_file, ["file_id"], "left")
