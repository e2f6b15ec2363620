"""Input tables, stored as ``<name>.parquet`` in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from chargeloom.columns import CHARGE_TABLE_COLUMNS, METADATA_FIELDS, string_schema
from chargeloom.sources.deliveries import Deliveries

SCHEMAS = {
    "landed_files": "file_id BIGINT, folder STRING, file_name STRING, landed_at TIMESTAMP",
    "file_lines": "file_id BIGINT, line_no BIGINT, line_bytes BINARY",
    "staged_charges": f"{string_schema(CHARGE_TABLE_COLUMNS)}, loaded_at TIMESTAMP",
    "hospital_metadata": f"source_file STRING, {string_schema(METADATA_FIELDS)}, logged_at TIMESTAMP",
    "archive_files": "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "archive_blocks": "file_path STRING, block_no BIGINT, block_bytes BINARY",
    "payer_reviews": (
        "review_id BIGINT, payer_name STRING, reviewed_payer STRING, reviewed_at TIMESTAMP"
    ),
    "payer_canon": "list_no BIGINT, display_name STRING",
    "payer_rules": "rule_no BIGINT, spelling STRING, display_name STRING",
    "payer_prefixes": "payer_prefix STRING",
}

# Canonical payers and prefixes are inlined into query plans, which is safe only for small tables.
MAX_LOOKUP_ROWS = 20_000


@dataclass(frozen=True)
class InputTables:
    """Reads the tables defined in ``SCHEMAS`` from ``folder``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def deliveries(self) -> Deliveries:
        """Return the delivered files stored in ``landed_files`` and ``file_lines``."""
        return Deliveries.in_tables(self["landed_files"], self["file_lines"])

    def payer_prefixes(self) -> list[str]:
        """Return the payer names that can prefix the payer-and-plan text in a column header."""
        return [row.payer_prefix for row in collect_lookup_rows(self["payer_prefixes"])]


def collect_lookup_rows(lookup_df: DataFrame) -> list[Row]:
    """Collect a lookup table to the driver, raising if it exceeds ``MAX_LOOKUP_ROWS``."""
    rows = lookup_df.take(MAX_LOOKUP_ROWS + 1)
    if len(rows) > MAX_LOOKUP_ROWS:
        raise ValueError(
            f"A list of {lookup_df.columns} may not exceed {MAX_LOOKUP_ROWS} entries."
        )
    return rows
