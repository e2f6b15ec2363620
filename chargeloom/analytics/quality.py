"""Data quality checks for the completeness and plausibility of the loaded charges."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import (
    CHARGE_KEY_COLUMNS,
    filter_priced_rows,
    with_valid_amounts,
)
from chargeloom.columns import AMOUNT_COLUMNS, CHARGE_COLUMNS
from chargeloom.functions.aggregates import max_by_weight
from chargeloom.functions.amounts import (
    parse_amount,
    to_dollars,
    to_units,
    valid_amount_or_null,
)
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.functions.text import collapse_spaces, has_value
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.scaling.quantiles import (
    aggregate_with_median,
    rank_value_counts,
    tallied_quantile,
)
from chargeloom.session import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_missing(charges: DataFrame) -> DataFrame:
    """Profile each charge column: missing values, files with no values, cardinality, max length."""
    populated_counts = (
        F.count_if(has_value(F.col(name))).alias(name) for name in CHARGE_COLUMNS
    )
    counts_by_file = charges.groupBy("source_file").agg(
        F.count("*").alias("rows"), *populated_counts
    )
    missing_rows = F.sum(F.col("rows") - F.col("filled"))
    missing_stats = (
        counts_by_file.unpivot("rows", list(CHARGE_COLUMNS), "column_name", "filled")
        .groupBy("column_name")
        .agg(
            missing_rows.alias("missing_rows"),
            (missing_rows / F.sum("rows")).alias("missing_share"),
            F.count_if(F.col("filled") == 0).alias("files_all_missing"),
        )
    )
    length = F.when(has_value(F.col("value")), F.length("value"))
    value_stats = (
        charges.unpivot([], list(CHARGE_COLUMNS), "column_name", "value")
        .dropna()
        .distinct()
        .groupBy("column_name")
        .agg(
            F.count(length).alias("distinct_values"), F.max(length).alias("max_length")
        )
    )
    return (
        create_local_df(charges.sparkSession, zip(CHARGE_COLUMNS), "column_name STRING")
        .join(missing_stats, "column_name", "left")
        .join(value_stats, "column_name", "left")
        .fillna(0, ["missing_rows", "files_all_missing", "distinct_values"])
    )


def describe_amounts(charges: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles for each amount column's valid values."""
    value_counts = checkpoint(_count_amount_values(charges))
    value, count = F.col("value"), F.col("count")
    totals = value_counts.groupBy("amount_name").agg(
        F.sum(count).alias("group_size"),
        (F.sum(value * count).cast("double") / F.sum(count)).alias("mean_value"),
    )
    ranked = rank_value_counts(
        join_lookup(value_counts, checkpoint_and_measure(totals), ["amount_name"]),
        ["amount_name"],
    )
    sum_of_squares = F.sum(count * (value - F.col("mean_value")) ** 2)
    stats = ranked.groupBy("amount_name").agg(
        F.sum(count).alias("value_count"),
        F.first("mean_value").alias("mean_value"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_dev"),
        F.min(value).alias("min_value"),
        *(
            tallied_quantile(fraction).alias(name)
            for name, fraction in QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
    amount_names = create_local_df(
        charges.sparkSession, zip(AMOUNT_COLUMNS), "amount_name STRING"
    )
    return amount_names.join(stats, "amount_name", "left").fillna({"value_count": 0})


def audit_ranges(charges: DataFrame) -> DataFrame:
    """Count each file's rows with an inconsistent price, minimum, maximum or gross charge."""
    amount_names = ("price", "gross", "stated_min", "stated_max")
    price, gross, stated_min, stated_max = map(F.col, amount_names)
    violations = {
        "below_min": price < stated_min,
        "above_max": price > stated_max,
        "above_gross": price > gross,
        "inverted_range": stated_min > stated_max,
    }
    return (
        with_valid_amounts(charges, *amount_names)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("charge_rows"),
            F.count(price).alias("priced_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            F.count_if(reduce(operator.or_, violations.values())).alias("flagged_rows"),
        )
    )


def find_outliers(
    charges: DataFrame, factor: int = 10, min_prices: int = 5
) -> DataFrame:
    """Return the prices more than ``factor`` times above or below their code's median.

    Codes with fewer than ``min_prices`` prices are skipped.
    """
    prices = checkpoint(
        filter_priced_rows(charges, "code").select(*CHARGE_KEY_COLUMNS, "price")
    )
    units = to_units(F.col("price"))
    median = F.col("median")
    medians = aggregate_with_median(
        prices, ["code"], units, F.count("*").alias("price_count")
    )
    direction = F.when(units > median * factor, "high").when(
        units * factor < median, "low"
    )
    return (
        join_lookup(
            prices,
            checkpoint_and_measure(medians.where(F.col("price_count") >= min_prices)),
            ["code"],
        )
        .withColumns({"code_median": to_dollars(median), "direction": direction})
        .where("direction IS NOT NULL")
        .select(*CHARGE_KEY_COLUMNS, "price", "code_median", "direction")
    )


def most_common_descriptions(charges: DataFrame) -> DataFrame:
    """Return the description used by the most files for each code, ignoring case and spacing."""
    descriptions = (
        charges.select("code", "description", "source_file").dropna().distinct()
    )
    normalized_text = F.trim(collapse_spaces(F.lower("description")))
    normalized = with_columns_once(descriptions, wording=normalized_text).where(
        "wording != ''"
    )
    top_descriptions = (
        normalized.groupBy("code", "wording")
        .agg(F.count_distinct("source_file").alias("files"))
        .groupBy("code")
        .agg(
            max_by_weight("wording", "files").alias("wording"),
            F.max("files").alias("wording_files"),
            F.count("*").alias("wordings"),
        )
    )
    file_counts = normalized.groupBy("code").agg(
        F.count_distinct("source_file").alias("code_files")
    )
    return join_unique(top_descriptions, file_counts, ["code"]).select(
        "code", "wording", "wording_files", "code_files", "wordings"
    )


def _count_amount_values(charges: DataFrame) -> DataFrame:
    """Return valid value counts by ``amount_name``, parsing each distinct string only once."""
    columns = [
        F.col(source_column).alias(name)
        for name, source_column in AMOUNT_COLUMNS.items()
    ]
    unpivoted = charges.unpivot([], columns, "amount_name", "text").where(
        "text IS NOT NULL"
    )
    parsed = with_columns_once(
        unpivoted.groupBy("amount_name", "text").count(), value=parse_amount("text")
    )
    return parsed.where(F.isnotnull(valid_amount_or_null(F.col("value")))).drop("text")
