"""Detect each file's encoding and delimiter, and read its first records."""

import codecs

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.block_readers import read_file_head
from chargeloom.functions.delimited import CP1252, UTF_8
from chargeloom.functions.encoding import LATIN_1, has_bom, is_utf8
from chargeloom.functions.evaluation import with_fields_once
from chargeloom.operators.records import concat_lines, ordered_lines
from chargeloom.scaling.joins import join_unique, spread
from chargeloom.sources.deliveries import HEAD_LINES, Deliveries, select_head_candidates


def detect_encodings(deliveries: Deliveries) -> DataFrame:
    """Return each file's encoding, BOM flag, invalid UTF-8 line count and non-ASCII character count.

    A single invalid line anywhere in a file classifies the whole file as Windows-1252.
    """
    line = F.col("line_bytes")
    is_ascii = is_utf8(line) & (F.length(line.cast("string")) == F.length(line))
    high_bytes = F.when(
        ~is_ascii, F.regexp_replace(F.decode(line, LATIN_1), r"[\x00-\x7F]+", "")
    )
    lead_bytes = F.regexp_replace("high_bytes", r"[\x80-\xBF]+", "")
    first_bom_line = F.min(F.when(has_bom(line), F.col("line_no")))
    counts = (
        deliveries.lines.withColumn("high_bytes", high_bytes)
        .groupBy("file_id")
        .agg(
            F.count_if(~is_utf8(line)).alias("invalid_lines"),
            (first_bom_line == F.min("line_no")).alias("has_bom"),
            F.sum(F.length("high_bytes")).alias("cp1252_chars"),
            F.sum(F.length(lead_bytes)).alias("utf8_chars"),
        )
    )
    is_valid_utf8 = F.col("invalid_lines") == 0
    bom_count = F.col("has_bom").cast("int")
    non_ascii_chars = F.when(is_valid_utf8, F.col("utf8_chars") - bom_count).otherwise(
        F.col("cp1252_chars") - bom_count * len(codecs.BOM_UTF8)
    )
    return (
        join_unique(deliveries.files.select("file_id"), counts, ["file_id"], "left")
        .fillna(0)
        .fillna(False)
        .select(
            "file_id",
            F.when(is_valid_utf8, UTF_8).otherwise(CP1252).alias("encoding"),
            "has_bom",
            "invalid_lines",
            non_ascii_chars.alias("non_ascii_chars"),
        )
    )


def read_openings(deliveries: Deliveries, record_count: int = 0) -> DataFrame:
    """Return the files with ``encoding``, ``has_bom`` and the fields from ``read_file_head``.

    The text is scanned once, and only each file's first lines are shuffled.
    """
    files = join_unique(
        deliveries.files, _first_lines(deliveries.openings), ["file_id"], "left"
    )
    head_bytes = concat_lines("lines")
    with_encoding = files.withColumns(
        {
            "encoding": F.when(~F.col("is_utf8"), CP1252).otherwise(UTF_8),
            "has_bom": has_bom(head_bytes),
        }
    )
    block = F.struct(head_bytes.alias("data"), "encoding", "has_bom")
    parsed = with_fields_once(
        with_encoding, read_file_head(block, HEAD_LINES, record_count)
    )
    return parsed.drop("lines", "is_utf8")


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's ``is_utf8`` flag and a bounded array of ``lines`` starting with its head."""
    return (
        spread(select_head_candidates(lines), "file_id")
        .groupBy("file_id")
        .agg(F.bool_and("is_utf8").alias("is_utf8"), ordered_lines().alias("lines"))
    )
