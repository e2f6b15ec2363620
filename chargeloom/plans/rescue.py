"""Fallback loading for deliveries that produced no charges during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.operators import gate
from chargeloom.operators.headers import (
    find_headers,
    standard_charge_fields,
    standardized_tables,
)
from chargeloom.plans.ingest import Ingest, Loader
from chargeloom.plans.rewriting import write_files
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.warehouse import Warehouse


class FallbackLoader(Loader):
    """Reprocess files for which ``ingest`` produced no charges and load them into ``table``.

    The header is the first record, at any position, that names a code type and a standard charge,
    or else the record after the first ``preamble`` records. Each file with a header is also
    rewritten under ``output``, with standard column names in its first row.
    """

    def __init__(
        self,
        ingest: Ingest,
        warehouse: Warehouse,
        table: str,
        output: str,
        preamble: int | None = None,
    ) -> None:
        super().__init__(ingest.folder, warehouse, table, ingest.payer_prefixes)
        self._ingest = ingest
        self._output = output
        self._preamble = preamble

    def refresh(self) -> None:
        super().refresh()
        self._ingest.refresh()

    def still_without_charges(self) -> DataFrame:
        """Return the files with no charges after the fallback load, each with its ``reason``."""
        ledger = self.ledger.read().where("charge_rows = 0")
        reason = F.when(F.col("status") == gate.READY, gate.NO_CHARGES).otherwise(
            F.col("reason")
        )
        return ledger.select("file_id", "file_path", reason.alias("reason"))

    def _unfinished(self, files: DataFrame) -> DataFrame:
        rejected = self._ingest.ledger.read().where("charge_rows = 0")
        return join_unique(
            super()._unfinished(files), rejected, ["file_id"], "left_semi"
        )

    def _verdicts(self, deliveries: Deliveries) -> DataFrame:
        return gate.validate_header_present(find_headers(deliveries, self._preamble))

    def _charge_fields(self, ready: DataFrame) -> DataFrame:
        return standard_charge_fields(ready)

    def _write(
        self, commit: str, deliveries: Deliveries, validation_results: DataFrame
    ) -> None:
        ready = validation_results.where(F.col("status") == gate.READY)
        rows = checkpoint(standardized_tables(deliveries.lines_of(ready), ready))
        super()._write(commit, deliveries, validation_results)
        write_files(rows, validation_results, self._output)
