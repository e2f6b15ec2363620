"""Fault isolation that prevents one bad file from failing an entire batch."""

import re
from collections.abc import Callable
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chargeloom.operators.records import OversizedRecordsError
from chargeloom.reporting import LOGGER
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.file_systems import parse_lost_file_error

Result = TypeVar("Result")

RECORD_BYTES_SETTING = "spark.chargeloom.largeRecordBytes"
DEFAULT_RECORD_BYTES = 16 << 20

# Exception types raised in Python when a Spark job fails.
JOB_ERRORS = (Py4JJavaError, PySparkException)

_CAUSE_PATTERN = re.compile(
    r"\w+(?:Error|Exception): (?!Job aborted|An error occurred)\S.*"
)


def run_with_fault_isolation(
    deliveries: Deliveries,
    process_batch: Callable[[Deliveries], Result],
    before_attempt: Callable[[Deliveries], str | None] = lambda single_file: None,
) -> list[Result]:
    """Run ``process_batch`` on all files, split into batches if needed, and return each result.

    ``process_batch`` must be atomic. A file that becomes unreadable during processing is marked
    with a ``read_error``, and the batch is retried.

    An oversized record (e.g. from an unclosed quote) can exhaust a task's memory. Affected files
    are deferred until the rest are done, then tried individually with no record size limit. If that
    fails, or ``before_attempt`` returns a skip reason, the file is processed with a ``read_error``.
    """
    conf = deliveries.files.sparkSession.conf
    max_record_bytes = int(conf.get(RECORD_BYTES_SETTING, str(DEFAULT_RECORD_BYTES)))
    file_id_col, deferred_ids = F.col("file_id"), []
    while True:
        main_batch = deliveries.where(
            ~file_id_col.isin(deferred_ids)
        ).with_record_budget(max_record_bytes)
        try:
            results = [_retry_without_lost_files(main_batch, process_batch)]
            break
        except OversizedRecordsError as oversized_error:
            deferred_ids += oversized_error.file_ids

    for deferred_id in deferred_ids:
        single_file = deliveries.where(file_id_col == deferred_id)
        if not (reason := before_attempt(single_file)):
            try:
                results.append(_retry_without_lost_files(single_file, process_batch))
                continue
            except JOB_ERRORS as error:
                reason = f"A very large record could not be processed: {extract_error_cause(error)}"
        LOGGER.warning("File %s is set aside. %s", deferred_id, reason)
        results.append(process_batch(single_file.failing(deferred_id, reason)))
    return results


def extract_error_cause(error: Exception) -> str:
    """Extract the cause from a failed job's error message, falling back to its first line."""
    match = _CAUSE_PATTERN.search(str(error))
    return match[0] if match else str(error).strip().partition("\n")[0]


def _retry_without_lost_files(
    deliveries: Deliveries, process_batch: Callable[[Deliveries], Result]
) -> Result:
    while True:
        try:
            return process_batch(deliveries)
        except JOB_ERRORS as error:
            if not (lost_file := parse_lost_file_error(error)):
                raise
            deliveries = deliveries.failing(*lost_file)
