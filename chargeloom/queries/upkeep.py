"""Queries that maintain, reconcile and export the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chargeloom.functions.file_names import CSV_FILES
from chargeloom.operators import reconcile
from chargeloom.operators.heads import PREAMBLE_RECORDS, read_heads
from chargeloom.operators.metadata import delivered_metadata, latest_metadata
from chargeloom.payers.dictionary import load_dictionary
from chargeloom.plans import exports, metadata_log, price_mart, recovery, redelivery
from chargeloom.session import run_concurrently, new_scratch_path
from chargeloom.sources.csv_export import read_export
from chargeloom.sources.tables import InputTables
from chargeloom.sources.warehouse import Warehouse


def replace_redelivered_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each file name's charges with its latest ready delivery and return the table."""
    tables = InputTables(spark, data_dir)
    charges_table = redelivery.ReplaceableCharges(Warehouse.scratch(spark))
    charges_table.seed(tables["staged_charges"])
    charges_table.apply(tables.deliveries(), tables.payer_prefixes())
    return charges_table.read()


def upsert_hospital_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metadata from new deliveries, keeping one current row per file name."""
    tables = InputTables(spark, data_dir)
    metadata_table = metadata_log.current_metadata_table(Warehouse.scratch(spark))
    metadata_table.replace(latest_metadata(tables["hospital_metadata"]))
    preambles = read_heads(tables.deliveries().named(CSV_FILES), PREAMBLE_RECORDS)
    return metadata_log.upsert_metadata(metadata_table, delivered_metadata(preambles))


def compact_staged_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact charges by dropping rerun duplicates and superseded partial or older loads."""
    charges_df = InputTables(spark, data_dir)["staged_charges"]
    return redelivery.write_compacted(charges_df, Warehouse.scratch(spark))


def build_price_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish current prices by file, code and canonical payer from deliveries and staged data."""
    tables = InputTables(spark, data_dir)
    prices_df = price_mart.current_prices(
        tables.deliveries(),
        tables["staged_charges"],
        tables["hospital_metadata"],
        tables.payer_prefixes(),
        load_dictionary(tables),
    )
    return price_mart.publish_mart(prices_df, Warehouse.scratch(spark))


def files_without_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that have a metadata row but no loaded charges."""
    tables = InputTables(spark, data_dir)
    return reconcile.logged_without_charges(
        tables["hospital_metadata"], tables["staged_charges"]
    )


def index_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one archive path per CSV file name, ignoring case and directory."""
    archive_df = InputTables(spark, data_dir)["archive_files"]
    return recovery.report_archive_index(archive_df, new_scratch_path(spark, "reports"))


def recover_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive file to restore and its target name for each file without charges."""
    tables = InputTables(spark, data_dir)
    return recovery.report_missing_files(
        tables["hospital_metadata"],
        tables["staged_charges"],
        tables["archive_files"],
        tables["landed_files"],
        new_scratch_path(spark, "reports"),
    )


def reconcile_file_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file name as archived, newly landed, logged or loaded."""
    tables = InputTables(spark, data_dir)
    return reconcile.file_states(
        tables["archive_files"],
        tables["landed_files"],
        tables["hospital_metadata"],
        tables["staged_charges"],
    )


def export_code_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export charges for the ten focus codes to CSV and read them back."""
    export_dir = new_scratch_path(spark, "export")
    exports.export_codes(InputTables(spark, data_dir)["staged_charges"], export_dir)
    return read_export(spark, export_dir, exports.EXPORT_COLUMNS)


def export_all_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export four columns of all charges as plain and gzip CSV, and read back the gzip export."""
    plain_dir = new_scratch_path(spark, "export")
    gzip_dir = new_scratch_path(spark, "export")
    export = partial(
        exports.export_charges, InputTables(spark, data_dir)["staged_charges"]
    )
    run_concurrently(
        spark, [partial(export, plain_dir), partial(export, gzip_dir, "gzip")]
    )
    return read_export(spark, gzip_dir, exports.EXPORT_COLUMNS)


def clean_payer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize payer names in the full export, write the cleaned CSV and read it back."""
    tables = InputTables(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    exports.export_charges(tables["staged_charges"], f"{export_dir}/plain")
    cleaned_df = exports.standardize_payer_names(
        spark,
        read_export(spark, f"{export_dir}/plain", exports.EXPORT_COLUMNS),
        standard=tables["payer_canon"],
        rules=tables["payer_rules"],
        replace=True,
        output=f"{export_dir}/cleaned",
    )
    reloaded_df = read_export(spark, f"{export_dir}/cleaned", cleaned_df.columns)
    return reloaded_df.withColumn("match_score", reloaded_df["match_score"].cast("int"))
