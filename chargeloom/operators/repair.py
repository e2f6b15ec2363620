"""Repair the data rows after each file's header to match the header's column count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.block_readers import split_rows
from chargeloom.functions.text import trim, strip_number_formatting
from chargeloom.operators.records import (
    Blocks,
    align_blocks,
    number_records,
    outline_files,
)


def repair_records(
    blocks: Blocks, files: DataFrame, cleaned: bool = False
) -> DataFrame:
    """Parse and repair the records of ``files``, which need ``header`` and ``header_record_no``.

    Each row has its file's columns, the ``split_rows`` fields and ``row_no`` (0 for the header).
    """
    records = number_records(
        blocks, files, split_rows("block", F.size("header"), cleaned)
    )
    return records.selectExpr("*", "record_no - header_record_no AS row_no", "record.*")


def data_rows(blocks: Blocks, files: DataFrame, cleaned: bool = False) -> DataFrame:
    """Return the non-empty rows from ``repair_records`` that follow the header."""
    return repair_records(blocks, files, cleaned).where("row_no > 0 AND has_values")


def file_tables(
    blocks: Blocks, files: DataFrame, header: Column, cells: Column
) -> DataFrame:
    """Return each file as a table: ``header`` at ``row_no`` 0, then the ``cells`` of its data rows.

    ``repaired`` flags rows that had too many or too few cells.
    """
    is_repaired = F.col("found_width") != F.size("header")
    data_df = data_rows(blocks, files).select(
        "file_id",
        "file_name",
        "row_no",
        cells.alias("cells"),
        is_repaired.alias("repaired"),
    )
    return data_df.union(
        files.select("file_id", "file_name", F.lit(0), header, F.lit(False))
    )


def repaired_tables(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``file_tables`` with all columns and the original header."""
    return file_tables(
        align_blocks(lines, files), files, F.col("header"), F.col("cells")
    )


def count_repairs(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Count the records after each file's header that were too long, too short or empty."""
    return outline_files(lines, files).compute(
        lambda blocks: _aggregate_repairs(blocks, files)
    )


def strip_number_marks(tables: DataFrame) -> DataFrame:
    """Trim every data cell in ``file_tables`` output and remove commas and percent signs.

    This optional step affects descriptions as well as amounts. ``changed_cells`` counts the cells
    modified in each row.
    """
    stripped = F.transform("cells", lambda cell: strip_number_formatting(trim(cell)))
    cleaned = F.when(F.col("row_no") > 0, stripped).otherwise(F.col("cells"))
    changed = F.array_remove(F.zip_with("cells", "cleaned", F.equal_null), True)
    return (
        tables.withColumn("cleaned", cleaned)
        .withColumns({"cells": F.col("cleaned"), "changed_cells": F.size(changed)})
        .drop("cleaned")
    )


def _aggregate_repairs(blocks: Blocks, files: DataFrame) -> DataFrame:
    is_data_row = F.col("row_no") > 0
    actual_width = F.col("found_width")
    expected_width = F.size("header")
    return (
        repair_records(blocks, files)
        .where("row_no >= 0")
        .groupBy("file_id", expected_width.alias("header_width"))
        .agg(
            F.count_if(is_data_row).alias("body_records"),
            F.count_if(actual_width > expected_width).alias("long_records"),
            F.count_if(actual_width < expected_width).alias("short_records"),
            F.count_if(actual_width != expected_width).alias("fixed_records"),
            F.count_if(is_data_row & ~F.col("has_values")).alias("null_records"),
        )
    )
