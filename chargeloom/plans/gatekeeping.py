"""Validate the integrity of the files in a landing folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from chargeloom.operators.gate import validate_files, ready_files
from chargeloom.operators.heads import read_heads
from chargeloom.operators.records import parse_records
from chargeloom.plans.folder_job import FolderJob, finished
from chargeloom.reporting import log_metrics
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.warehouse import AppendTable, Warehouse, stage_tables

_VALIDATION_COLUMNS = (
    "file_id BIGINT, file_name STRING, status STRING, reason STRING, encoding STRING,"
    " delimiter STRING"
)
_RECORD_COLUMNS = "file_id BIGINT, record_no BIGINT, cells ARRAY<STRING>"


class FileValidator(FolderJob):
    """Validates each file in ``folder`` once.

    Writes validation results to ``table`` and non-blank records of valid files to ``<table>_ready``.
    """

    def __init__(
        self, folder: LandingFolder, warehouse: Warehouse, table: str = "gate"
    ) -> None:
        self.verdicts = AppendTable(warehouse, table, _VALIDATION_COLUMNS)
        commits = self.verdicts.commits
        self.ready_records = AppendTable(
            warehouse, f"{table}_ready", _RECORD_COLUMNS, commits
        )
        super().__init__(folder, warehouse, table, self.verdicts, [self.ready_records])

    def _verdicts(self, deliveries: Deliveries) -> DataFrame:
        return validate_files(read_heads(deliveries))

    def _write(
        self, commit_id: str, deliveries: Deliveries, validation_results: DataFrame
    ) -> None:
        valid_files = ready_files(validation_results)
        rows_by_table = {
            self.verdicts: finished(validation_results),
            self.ready_records: parse_records(
                deliveries.lines_of(valid_files), valid_files
            ),
            self.quarantine: self._failures(validation_results),
        }
        stage_tables(commit_id, rows_by_table)

    def _report(self, counts: Mapping[str, int]) -> dict[str, int]:
        return log_metrics("Gate", counts)
