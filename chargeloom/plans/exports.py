"""Export charges to CSV and standardize the payer names in a table or an export."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.payers.dictionary import (
    PayerDictionary,
    build_canonical_table,
    derive_canonical_list,
    build_rules_table,
)
from chargeloom.payers.matching import (
    ADDED_COLUMNS,
    MATCH_THRESHOLD,
    select_payer_column,
    standardize_payer_column,
)
from chargeloom.sources.csv_export import read_export, write_export

EXPORT_COLUMNS = ("description", "code", "code_type", "payer_name")

# Default codes to compare: ten orthopaedic procedures.
FOCUS_CODES = (
    "20610",
    "20611",
    "27477",
    "27130",
    "20600",
    "20605",
    "29827",
    "29881",
    "26055",
    "29826",
)


def filter_by_codes(charges: DataFrame, codes: Iterable[str]) -> DataFrame:
    """Return the charges whose stored code exactly matches one of the trimmed ``codes``."""
    return charges.where(F.col("code").isin([code.strip() for code in codes]))


def export_codes(
    charges: DataFrame, folder: str, codes: Iterable[str] = FOCUS_CODES
) -> str:
    """Export the charges for the given ``codes`` and return the output path."""
    return export_charges(filter_by_codes(charges, codes), folder)


def export_charges(charges: DataFrame, folder: str, compression: str = "none") -> str:
    """Export the ``EXPORT_COLUMNS`` of all charges and return the output path."""
    return write_export(charges.select(*EXPORT_COLUMNS), folder, compression)


def standardize_payer_names(
    spark: SparkSession,
    data: DataFrame | str,
    column: str = "payer_name",
    *,
    standard: DataFrame | Sequence[str] | None = None,
    rules: DataFrame | Mapping[str, str] | None = None,
    threshold: float = MATCH_THRESHOLD,
    added_columns: Sequence[str] = ADDED_COLUMNS,
    replace: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Standardize the payer ``column`` of ``data``, which is a DataFrame or a CSV path.

    Args:
        standard: Canonical payers, as a list of names or a table with the ``payer_canon`` schema.
            Defaults to the most frequent normalized names in the data.
        rules: Spelling-to-payer rules, as a mapping or a table with the ``payer_rules`` schema.
        threshold: Minimum similarity score for a match, from 0 to 100.
        added_columns: Column names for the normalized name, canonical payer and match score.
        replace: Whether to replace matched spellings in ``column`` with their canonical names.
        output: Optional folder to which the result is also exported as CSV.

    Raises:
        ValueError: If ``column`` is missing from the data.
    """
    df = read_export(spark, data) if isinstance(data, str) else data
    payer_names = select_payer_column(df, column)
    if standard is None:
        standard = derive_canonical_list(payer_names)
    elif not isinstance(standard, DataFrame):
        standard = build_canonical_table(spark, standard)
    if isinstance(rules, Mapping):
        rules = build_rules_table(spark, rules)
    dictionary = PayerDictionary.from_tables(standard, rules)
    result = standardize_payer_column(
        df, dictionary, column, threshold, added_columns, replace
    )
    if output:
        write_export(result, output)
    return result
