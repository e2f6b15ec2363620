"""Parse monetary amounts and percentages from string-typed charge columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.text import SPACE, extract

AMOUNT_TYPE = "DECIMAL(18, 4)"

# Sentinel value that hospitals use when no amount is available.
PLACEHOLDER_AMOUNT = 999_999_999

UNITS_PER_DOLLAR = 10_000

_AMOUNT_PATTERN = rf"{SPACE}*+\$?+(-?+[0-9]{{1,13}}+(?:\.[0-9]++)?+){SPACE}*+"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a plain number with an optional leading dollar sign; return null for anything else."""
    return extract(text, _AMOUNT_PATTERN).cast(AMOUNT_TYPE)


def valid_amount_or_null(amount: Column) -> Column:
    """Return ``amount`` if it is positive and below ``PLACEHOLDER_AMOUNT``, otherwise null."""
    return F.when((amount > 0) & (amount < PLACEHOLDER_AMOUNT), amount)


def to_units(amount: Column) -> Column:
    """Convert an amount to integer ten-thousandths, whose halves and quarters are exact doubles."""
    return (amount * UNITS_PER_DOLLAR).cast("bigint")


def to_dollars(units: Column) -> Column:
    """Convert ten-thousandths, which may be fractional, to dollars as a double."""
    return units / float(UNITS_PER_DOLLAR)
