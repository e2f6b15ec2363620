"""Data quality, pricing and hospital queries over the staged charges."""

from pyspark.sql import DataFrame, SparkSession

from chargeloom.analytics import amounts, hospitals, payers, prices, quality
from chargeloom.analytics.shared_lists import shared_price_lists
from chargeloom.payers.dictionary import load_dictionary
from chargeloom.plans.exports import FOCUS_CODES
from chargeloom.sources.tables import InputTables


def type_charge_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each charge's amounts to numeric types and count the values that fail to parse."""
    return amounts.parse_charge_amounts(InputTables(spark, data_dir)["staged_charges"])


def resolve_effective_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each charge to a dollar price, including percentage and estimated rates."""
    return amounts.compute_effective_prices(
        InputTables(spark, data_dir)["staged_charges"]
    )


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each charge column, overall and by file."""
    return quality.profile_missing(InputTables(spark, data_dir)["staged_charges"])


def describe_charge_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each amount column."""
    return quality.describe_amounts(InputTables(spark, data_dir)["staged_charges"])


def audit_stated_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices per file that are outside their stated range or above the gross charge."""
    return quality.audit_ranges(InputTables(spark, data_dir)["staged_charges"])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that differ from their code's median by more than a factor of ten."""
    return quality.find_outliers(InputTables(spark, data_dir)["staged_charges"])


def code_description_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each code to the description used by the most files."""
    return quality.most_common_descriptions(
        InputTables(spark, data_dir)["staged_charges"]
    )


def price_stats_by_code_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by code and canonical payer across hospitals."""
    tables = InputTables(spark, data_dir)
    return payers.compute_price_stats(tables["staged_charges"], load_dictionary(tables))


def payer_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot median prices to one row per canonical payer and one column per focus code."""
    tables = InputTables(spark, data_dir)
    return payers.build_price_matrix(
        tables["staged_charges"], load_dictionary(tables), FOCUS_CODES
    )


def cash_versus_negotiated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each canonical payer's price exceeds the same service's cash price."""
    tables = InputTables(spark, data_dir)
    return payers.compare_with_cash(tables["staged_charges"], load_dictionary(tables))


def payer_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare canonical payers pairwise on the same codes at the same hospitals."""
    tables = InputTables(spark, data_dir)
    return payers.compare_payer_pairs(tables["staged_charges"], load_dictionary(tables))


def methodology_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up charges by canonical payer, rate methodology and setting, with subtotals."""
    tables = InputTables(spark, data_dir)
    return payers.roll_up_methodologies(
        tables["staged_charges"], load_dictionary(tables)
    )


def approx_payer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct file, code and service counts by canonical payer and month."""
    tables = InputTables(spark, data_dir)
    return payers.estimate_coverage(tables["staged_charges"], load_dictionary(tables))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles for each code."""
    return prices.estimate_quantiles(InputTables(spark, data_dir)["staged_charges"])


def hospital_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's price index relative to the market, over the codes it prices."""
    return prices.compute_price_index(InputTables(spark, data_dir)["staged_charges"])


def cheapest_hospitals_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five files with the lowest cash price for each code."""
    tables = InputTables(spark, data_dir)
    return prices.find_cheapest_files(
        tables["staged_charges"], tables["hospital_metadata"]
    )


def price_changes_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that were added, removed or changed between consecutive loads of a file."""
    return prices.diff_consecutive_loads(InputTables(spark, data_dir)["staged_charges"])


def find_shared_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files with near-duplicate negotiated price lists."""
    return shared_price_lists(InputTables(spark, data_dir)["staged_charges"])


def hospital_file_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each file's price list at the time the file was last seen."""
    tables = InputTables(spark, data_dir)
    return hospitals.compute_freshness(
        tables["hospital_metadata"], tables["staged_charges"]
    )


def resolve_hospital_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link files from the same hospital across name, address and license changes."""
    return hospitals.link_hospital_files(
        InputTables(spark, data_dir)["hospital_metadata"]
    )
