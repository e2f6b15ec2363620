"""Rewrite deliveries as well-formed UTF-8 CSV for file-based tools.

Each run overwrites the previous output. Every file, regardless of size, becomes a folder
``files/<file_id>/<file_name>`` of ``part-<n>.csv`` files, each with the header, so that large files
can be written in parallel. ``report`` lists every file with its outcome.
"""

from collections import Counter
from collections.abc import Callable
from contextlib import nullcontext
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.operators.gate import (
    FAILED,
    READY,
    validate_header_present,
    validate_files,
)
from chargeloom.operators.headers import find_headers, standardized_tables
from chargeloom.operators.heads import read_heads, with_header
from chargeloom.operators.repair import repaired_tables, strip_number_marks
from chargeloom.plans.isolation import run_with_fault_isolation
from chargeloom.reporting import log_metrics
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_with_metrics
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.csv_export import write_csv
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.plain_files import (
    get_current_output_path,
    replacing_output,
    write_tables,
)

PART_ROWS_SETTING = "spark.chargeloom.rowsPerPart"
DEFAULT_PART_ROWS = 50_000


def write_repaired_files(
    deliveries: Deliveries, output: str, preamble: int | None = None
) -> DataFrame:
    """Write the files with preambles removed and ragged rows repaired, and return the rows.

    By default, only files that pass validation are written. If ``preamble`` is given, that many
    records are skipped in every file instead, and the next record is used as the header.
    """
    rows = _rewrite("Preamble removal", repaired_tables, deliveries, output, preamble)
    return rows.drop("file_name")


def write_standardized_files(
    deliveries: Deliveries,
    output: str,
    clean_values: bool = False,
    preamble: int | None = None,
) -> DataFrame:
    """Like ``write_repaired_files``, but also standardize column names and drop notes columns.

    With ``clean_values``, strip padding, commas and percent signs from every cell.
    """

    def standardize(lines: DataFrame, files: DataFrame) -> DataFrame:
        tables = standardized_tables(lines, files)
        return strip_number_marks(tables) if clean_values else tables

    rows = _rewrite("Column standardization", standardize, deliveries, output, preamble)
    return rows.drop("file_name", "repaired")


def write_files(
    rows: DataFrame, validation_results: DataFrame, folder: str
) -> dict[str, int]:
    """Append checkpointed ``file_tables`` rows and a report to ``folder``; return the totals."""
    file_stats = rows.groupBy("file_id").agg(
        (F.count("*") - 1).alias("data_rows"),
        F.count_if("repaired").alias("repaired_rows"),
        F.max("row_no").alias("last_row_no"),
    )
    error = F.coalesce(
        "write_error", F.when(F.col("status") == FAILED, F.col("reason"))
    )
    failures = write_tables(_split_into_parts(rows, file_stats), f"{folder}/files")
    files_with_stats = join_unique(validation_results, file_stats, ["file_id"], "left")
    outcomes, totals = checkpoint_with_metrics(
        join_unique(files_with_stats, failures.frame, ["file_id"], "left").select(
            "file_id", "file_name", "data_rows", "repaired_rows", error.alias("error")
        ),
        succeeded=F.count_if(F.isnull("error")),
        total=F.count("*"),
        repaired_rows=F.coalesce(F.sum("repaired_rows"), F.lit(0)),
    )
    write_csv(outcomes, f"{folder}/report")
    return totals


def _rewrite(
    title: str,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    deliveries: Deliveries,
    output: str,
    preamble: int | None,
) -> DataFrame:
    totals: Counter[str] = Counter()

    def process_batch(batch: Deliveries) -> DataFrame:
        if preamble is None:
            validation_results = checkpoint(
                with_header(validate_files(read_heads(batch)))
            )
        else:
            validation_results = validate_header_present(find_headers(batch, preamble))
        ready = validation_results.where(F.col("status") == READY)
        rows = checkpoint(transform(batch.lines_of(ready), ready))
        # Deferred files are appended to the output already published by an earlier batch.
        overwrite_context = replacing_output(rows.sparkSession, output)
        with (
            nullcontext(get_current_output_path(output))
            if totals
            else overwrite_context
        ) as folder:
            totals.update(write_files(rows, validation_results, folder))
        return rows

    rows = reduce(
        DataFrame.unionByName, run_with_fault_isolation(deliveries, process_batch)
    )
    log_metrics(title, totals)
    return rows


def _split_into_parts(rows: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Assign each row a ``destination`` part file, repeating the header in every part."""
    rows_per_part = int(
        rows.sparkSession.conf.get(PART_ROWS_SETTING, str(DEFAULT_PART_ROWS))
    )
    part_numbers = F.sequence(F.lit(0), F.floor(F.col("last_row_no") / rows_per_part))
    headers = join_unique(rows.where("row_no = 0"), file_stats, ["file_id"]).select(
        *rows.columns, F.explode(part_numbers).alias("part")
    )
    data_rows = rows.where("row_no > 0").withColumn(
        "part", F.floor(F.col("row_no") / rows_per_part)
    )
    destination = F.format_string("%d/%s/part-%06d.csv", "file_id", "file_name", "part")
    return headers.unionByName(data_rows).withColumn("destination", destination)
