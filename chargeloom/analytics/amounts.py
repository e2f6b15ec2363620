"""Parse numeric amounts from the string columns of the charges table."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import AMOUNT_COLUMNS
from chargeloom.functions.amounts import AMOUNT_TYPE, parse_amount, valid_amount_or_null
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.scaling.checkpoints import checkpoint

# Columns that identify the file, billing code, payer and plan of a charge.
CHARGE_KEY_COLUMNS = ("source_file", "code", "payer_name", "plan_name")


def with_amounts(charges: DataFrame, *names: str) -> DataFrame:
    """Add the named ``AMOUNT_COLUMNS`` as decimals; non-numeric strings become null."""
    return with_columns_once(
        charges, **{name: parse_amount(AMOUNT_COLUMNS[name]) for name in names}
    )


def with_valid_amounts(charges: DataFrame, *names: str) -> DataFrame:
    """Like ``with_amounts``, but invalid amounts are null. ``price`` is the valid dollar amount."""
    source_columns = {**AMOUNT_COLUMNS, "price": AMOUNT_COLUMNS["dollar"]}
    parsed = with_columns_once(
        charges, **{name: parse_amount(source_columns[name]) for name in names}
    )
    return parsed.withColumns(
        {name: valid_amount_or_null(F.col(name)) for name in names}
    )


def filter_priced_rows(charges: DataFrame, *required_columns: str) -> DataFrame:
    """Return the rows with a valid ``price`` and no nulls in ``required_columns``."""
    for name in (AMOUNT_COLUMNS["dollar"], *required_columns):
        charges = charges.where(F.isnotnull(name))
    return with_valid_amounts(charges, "price").where("price IS NOT NULL")


def count_prices(charges: DataFrame, *required_columns: str) -> DataFrame:
    """Count priced rows by file, code, raw payer name and price, and checkpoint the result."""
    keys = ("source_file", "code", "payer_name", "price")
    return checkpoint(
        filter_priced_rows(charges, *required_columns).groupBy(*keys).count()
    )


def parse_charge_amounts(charges: DataFrame) -> DataFrame:
    """Return each charge with its seven parsed amounts, ``price`` and number of parse failures."""
    bad_amounts = sum(
        (F.isnotnull(source_column) & F.isnull(name)).cast("int")
        for name, source_column in AMOUNT_COLUMNS.items()
    )
    return with_amounts(charges, *AMOUNT_COLUMNS).select(
        *CHARGE_KEY_COLUMNS,
        *AMOUNT_COLUMNS,
        valid_amount_or_null(F.col("dollar")).alias("price"),
        bad_amounts.alias("bad_amounts"),
    )


def compute_effective_prices(charges: DataFrame) -> DataFrame:
    """Return each charge's dollar price, falling back to percentage of gross, then the estimate."""
    percentage = F.col("percentage")
    # A low-precision decimal preserves the product's full scale, so it is rounded only once.
    fraction = F.when(percentage <= 100, percentage).cast("DECIMAL(7, 4)") * Decimal(
        "0.01"
    )
    prices_by_basis = {
        "dollar": F.col("price"),
        "percentage": (F.col("gross") * fraction).cast(AMOUNT_TYPE),
        "estimate": F.col("estimate"),
    }
    basis_labels = (
        F.when(F.isnotnull(value), basis) for basis, value in prices_by_basis.items()
    )
    return with_valid_amounts(
        charges, "price", "gross", "percentage", "estimate"
    ).select(
        *CHARGE_KEY_COLUMNS,
        F.coalesce(*basis_labels, F.lit("none")).alias("basis"),
        F.coalesce(*prices_by_basis.values()).alias("effective_price"),
    )
