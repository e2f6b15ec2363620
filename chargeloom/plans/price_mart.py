"""Aggregate raw deliveries and warehouse charges into prices per file, code and canonical payer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import count_prices
from chargeloom.functions.amounts import AMOUNT_TYPE, to_dollars, to_units
from chargeloom.operators.gate import validate_deliveries
from chargeloom.operators.loads import latest_loads
from chargeloom.operators.metadata import delivered_metadata, merge_metadata
from chargeloom.payers.dictionary import PayerDictionary
from chargeloom.payers.matching import standardize_payer_column
from chargeloom.plans.redelivery import extract_version_charges, latest_file_versions
from chargeloom.scaling.checkpoints import Measured, checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup
from chargeloom.scaling.quantiles import aggregate_with_median, groups_within_limit
from chargeloom.session import run_concurrently
from chargeloom.sources.deliveries import Deliveries
from chargeloom.sources.warehouse import SnapshotTable, Warehouse

MART_COLUMNS = (
    "source_file STRING, code STRING, payer STRING, hospital_name STRING, price_count BIGINT,"
    f" min_price {AMOUNT_TYPE}, median_price DOUBLE, max_price {AMOUNT_TYPE}"
)

_REQUIRED_COLUMNS = (
    "source_file",
    "loaded_at",
    "code",
    "payer_name",
    "standard_charge_negotiated_dollar",
)


def current_prices(
    deliveries: Deliveries,
    charges: DataFrame,
    metadata: DataFrame,
    payer_prefixes: Sequence[str],
    dictionary: PayerDictionary,
) -> DataFrame:
    """Build the mart rows from each source file's latest delivery, falling back to its latest load.

    Spellings that match no canonical payer are kept unchanged.
    """
    validation_results = validate_deliveries(deliveries)
    latest_versions = checkpoint(latest_file_versions(validation_results))
    new_charges, existing_charges, hospital_names = run_concurrently(
        charges.sparkSession,
        [
            lambda: extract_version_charges(
                deliveries.lines, latest_versions, payer_prefixes
            ),
            lambda: latest_loads(
                charges.select(*_REQUIRED_COLUMNS),
                without=latest_versions.select("source_file"),
            ),
            lambda: _hospital_names(metadata, validation_results),
        ],
    )
    price_counts = count_prices(
        existing_charges.unionByName(new_charges.select(*_REQUIRED_COLUMNS)),
        "code",
        "payer_name",
    )
    return join_lookup(
        _price_stats(price_counts, dictionary),
        hospital_names,
        ["source_file"],
        "left",
        price_counts,
    )


def publish_mart(
    prices: DataFrame, warehouse: Warehouse, table: str = "price_mart"
) -> DataFrame:
    """Overwrite ``table`` with the output of ``current_prices`` and return the published table."""
    mart = SnapshotTable(warehouse, table, MART_COLUMNS)
    mart.replace(prices)
    return mart.read()


def _hospital_names(metadata: DataFrame, file_heads: DataFrame) -> Measured:
    merged_metadata = merge_metadata(metadata, delivered_metadata(file_heads))
    return checkpoint_and_measure(
        merged_metadata.select("source_file", "hospital_name")
    )


def _price_stats(price_counts: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    payer_prices = price_counts.withColumnRenamed("payer_name", "payer")
    stats = aggregate_with_median(
        standardize_payer_column(payer_prices, dictionary, "payer", replace=True),
        ["source_file", "code", "payer"],
        to_units(F.col("price")),
        F.sum("count").alias("price_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        copies="count",
        all_small=groups_within_limit(payer_prices, ["source_file", "code"]),
    )
    return stats.withColumn("median_price", to_dollars(F.col("median"))).drop("median")
