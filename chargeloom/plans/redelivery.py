"""A charges table where a new delivery replaces all earlier rows with the same file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import CHARGE_TABLE_COLUMNS
from chargeloom.operators.gate import validate_deliveries, ready_files
from chargeloom.operators.loads import compact, latest_deliveries
from chargeloom.operators.unpivot import transform_mapped_rows, tall_charges
from chargeloom.reporting import log_metrics
from chargeloom.scaling.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.tables import SCHEMAS
from chargeloom.sources.warehouse import (
    AppendTable,
    SnapshotTable,
    Warehouse,
    append_atomically,
)

_SEED_LABEL = "seed"
_REPLACED_COLUMNS = "source_file STRING, file_id BIGINT"


def latest_file_versions(validation_results: DataFrame) -> DataFrame:
    """Return the latest ready delivery per file name, with the name copied to ``source_file``."""
    return latest_deliveries(ready_files(validation_results)).withColumn(
        "source_file", F.col("file_name")
    )


def extract_version_charges(
    lines: DataFrame, file_versions: DataFrame, payer_prefixes: Sequence[str]
) -> DataFrame:
    """Extract charges from ``file_versions``, using each file's ``landed_at`` as ``loaded_at``."""
    charges = transform_mapped_rows(tall_charges, lines, file_versions, payer_prefixes)
    return charges.selectExpr(*CHARGE_TABLE_COLUMNS, "landed_at AS loaded_at")


class ReplaceableCharges:
    """A merge-on-read charges table exposed as the view ``name``.

    Existing data is never rewritten, so the cost of a replacement depends only on the new files.
    One commit appends their rows to ``<name>_rows`` and their names to ``<name>_replaced``. Readers
    filter out rows older than the latest replacement of their file name.
    """

    def __init__(self, warehouse: Warehouse, name: str = "charges") -> None:
        self._rows = AppendTable(warehouse, f"{name}_rows", SCHEMAS["staged_charges"])
        commits = self._rows.commits
        self._replaced = AppendTable(
            warehouse, f"{name}_replaced", _REPLACED_COLUMNS, commits
        )
        warehouse.create_view(
            name,
            f"""SELECT * EXCEPT (commit) FROM {self._rows.name} AS c
                ANTI JOIN {self._replaced.name} AS r
                    ON r.source_file = c.source_file AND r.commit > c.commit""",
        )

    def read(self) -> DataFrame:
        """Return the rows that have not been replaced."""
        last_replacements = checkpoint_and_measure(self._last_replacements())
        return (
            join_lookup(
                self._rows.read_with_commit(),
                last_replacements,
                ["source_file"],
                "left",
            )
            .where("replaced_in IS NULL OR commit >= replaced_in")
            .select(*self._rows.column_names)
        )

    def seed(self, charges: DataFrame) -> None:
        """Seed the table with previously loaded charges, unless it is already seeded."""
        if not self._rows.commits.has(_SEED_LABEL):
            self.append(charges, _SEED_LABEL)

    def append(self, charges: DataFrame, label: str = "write") -> DataFrame:
        """Append ``charges`` atomically and return the rows read back from that commit."""
        empty_replacements = self._replaced.read_with_commit([])
        commit = append_atomically(
            {self._rows: charges, self._replaced: empty_replacements}, label
        )
        return self._rows.read_with_commit([commit])

    def apply(
        self, deliveries: Deliveries, payer_prefixes: Sequence[str]
    ) -> dict[str, int]:
        """Replace each file name's rows with its latest ready delivery, even one with no charges.

        A delivery that is already the current version of its file is skipped.
        """
        self._rows.commits.refresh()
        latest = latest_file_versions(validate_deliveries(deliveries))
        new_versions, counts = checkpoint_with_metrics(
            join_unique(
                latest,
                self._last_replacements(),
                ["source_file", "file_id"],
                "left_anti",
            ),
            replaced_names=F.count("*"),
        )
        if counts["replaced_names"]:
            charges = extract_version_charges(
                deliveries.lines, new_versions, payer_prefixes
            )
            append_atomically({self._rows: charges, self._replaced: new_versions})
        return log_metrics("Redelivery", counts)

    def _last_replacements(self) -> DataFrame:
        return (
            self._replaced.read_with_commit()
            .groupBy("source_file")
            .agg(
                F.max("commit").alias("replaced_in"),
                F.max_by("file_id", "commit").alias("file_id"),
            )
        )


def write_compacted(
    charges: DataFrame, warehouse: Warehouse, table: str = "compacted_charges"
) -> DataFrame:
    """Write each file's latest load, deduplicated, to ``table`` without modifying ``charges``."""
    compacted = SnapshotTable(
        warehouse, table, f"{SCHEMAS['staged_charges']}, copies BIGINT"
    )
    compacted.replace(compact(charges))
    return compacted.read()
