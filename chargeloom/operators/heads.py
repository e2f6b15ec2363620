"""Read the head (first records) of each file, on which all file-level decisions are based."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.operators.formats import read_openings
from chargeloom.operators.records import line_counts_by_file, parse_records
from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.sources.deliveries import Deliveries

# A typical file has one record of metadata keys and one of metadata values before its header.
PREAMBLE_RECORDS = 2
HEADER_RECORD_NO = PREAMBLE_RECORDS + 1


def read_heads(deliveries: Deliveries, count: int = HEADER_RECORD_NO) -> DataFrame:
    """Return each file with its format and ``records``, up to ``count`` (line_count, cells) pairs.

    Records are parsed from each file's first lines. If blank lines or long quoted cells leave too
    few records in that sample, more of the file is read. The result is checkpointed.
    """
    samples = read_openings(deliveries, count).drop("agreeing_lines", "usual_count")
    heads, metrics = checkpoint_with_metrics(
        samples.withColumn("cut_short", F.col("cut_short") & F.isnull("read_error")),
        cut_short=F.count_if("cut_short"),
    )
    if metrics["cut_short"]:
        reparsed = _parse_heads(
            heads.where("cut_short").drop("records"), deliveries, count
        )
        heads = heads.where("NOT cut_short").unionByName(checkpoint(reparsed))
    return heads.drop("cut_short")


def record_cells(record_no: int) -> Column:
    """Return the cells of head record ``record_no`` (1-based), or null if it does not exist."""
    return F.get("records", record_no - 1)["cells"]


def with_header(heads: DataFrame, skip_rows: int = PREAMBLE_RECORDS) -> DataFrame:
    """Skip ``skip_rows`` records and add the next as ``header``, with its ``header_record_no``."""
    exprs = {
        "header": record_cells(skip_rows + 1),
        "header_record_no": F.lit(skip_rows + 1),
    }
    return heads.withColumns(exprs).drop("records")


def preview_cells(heads: DataFrame) -> DataFrame:
    """Explode the heads into one row per cell, with its position and record width."""
    return (
        heads.select(
            "file_id", F.posexplode("records.cells").alias("record_index", "cells")
        )
        .withColumn("width", F.size("cells"))
        .select("*", F.posexplode("cells").alias("column_index", "cell"))
        .selectExpr(
            "file_id",
            "record_index + 1L AS record_no",
            "column_index + 1 AS column_no",
            "width",
            "cell",
        )
    )


def _parse_heads(files: DataFrame, deliveries: Deliveries, count: int) -> DataFrame:
    file_ids = checkpoint_and_measure(files.select("file_id"))
    line_counts = line_counts_by_file(files)
    lines = join_lookup(
        deliveries.lines_of(files), file_ids, ["file_id"], "left_semi", line_counts
    )
    numbered_record = F.struct(
        "record_no", F.struct("line_count", "cells").alias("record")
    )
    first_records = (
        parse_records(lines, files, count)
        .groupBy("file_id")
        .agg(F.sort_array(F.collect_list(numbered_record))["record"].alias("records"))
    )
    with_records = join_unique(files, first_records, ["file_id"], "left")
    return with_records.withColumn("records", F.coalesce("records", F.array()))
