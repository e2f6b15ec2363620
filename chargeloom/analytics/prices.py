"""Price analytics by code, by hospital file and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import filter_priced_rows, with_valid_amounts
from chargeloom.functions.amounts import AMOUNT_TYPE, UNITS_PER_DOLLAR, to_units
from chargeloom.operators.loads import latest_loads
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup
from chargeloom.scaling.numbering import with_previous
from chargeloom.scaling.quantiles import aggregate_with_median

PRICE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def median_prices_by_file(charges: DataFrame) -> DataFrame:
    """Return the median price per file and code as ``units`` (ten-thousandths of a dollar)."""
    units = to_units(F.col("price"))
    price_counts = checkpoint(
        filter_priced_rows(charges, "code")
        .groupBy("source_file", "code", "price")
        .count()
    )
    medians = aggregate_with_median(
        price_counts, ["source_file", "code"], units, copies="count"
    )
    return medians.withColumnRenamed("median", "units")


def compute_price_index(charges: DataFrame, min_files: int = 3) -> DataFrame:
    """Compute the geometric mean of each file's price-to-market ratios across its priced codes.

    A code's market price is the median across files and requires at least ``min_files`` files.
    """
    file_medians = checkpoint(median_prices_by_file(charges))
    market_medians = aggregate_with_median(
        file_medians, ["code"], F.col("units"), F.count("*").alias("files")
    )
    price = F.col("units")
    market_price = F.col("median")
    return (
        join_lookup(
            file_medians,
            checkpoint_and_measure(market_medians.where(F.col("files") >= min_files)),
            ["code"],
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("code_count"),
            F.exp(F.avg(F.log(price / market_price))).alias("price_index"),
            F.count_if(price > market_price).alias("codes_above"),
        )
    )


def find_cheapest_files(
    charges: DataFrame, metadata: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` files per code with the lowest cash price in their latest load.

    Spark applies the limit within each task before the shuffle, so frequent codes cause no skew.
    """
    price_window = Window.partitionBy("code").orderBy("cash_price", "source_file")
    ranked = (
        with_valid_amounts(latest_loads(charges), "cash")
        .where("code IS NOT NULL AND cash IS NOT NULL")
        .groupBy("code", "source_file")
        .agg(F.min("cash").alias("cash_price"))
        .withColumn("price_rank", F.row_number().over(price_window))
        .where(F.col("price_rank") <= top_n)
    )
    latest_name = F.max_by("hospital_name", F.struct("logged_at", "hospital_name"))
    hospital_names = (
        metadata.where("hospital_name IS NOT NULL")
        .groupBy("source_file")
        .agg(latest_name.alias("hospital_name"))
    )
    return join_lookup(
        ranked, checkpoint_and_measure(hospital_names), ["source_file"], "left"
    ).select("code", "price_rank", "source_file", "hospital_name", "cash_price")


def diff_consecutive_loads(charges: DataFrame) -> DataFrame:
    """Return the rates added, removed, raised or lowered between consecutive loads of each file.

    Each price is used in up to two comparisons: as the new value against the previous load, and as
    the old value against the next load. A single aggregation then pairs the old and new values.
    """
    load_keys = ["source_file", "loaded_at"]
    rate_keys = ["code", "payer_name", "plan_name"]
    load_pairs = with_previous(
        charges.select(*load_keys).distinct(),
        ["source_file"],
        ["loaded_at"],
        ["loaded_at"],
    ).withColumnRenamed("loaded_at", "later")
    pairs_by_load = load_pairs.withColumn(
        "loaded_at", F.explode(F.array("previous_loaded_at", "later"))
    )

    is_new = F.col("loaded_at") == F.col("later")
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    change_kind = (
        F.when(F.isnull(old_price), "added")
        .when(F.isnull(new_price), "removed")
        .when(new_price > old_price, "raised")
        .otherwise("lowered")
    )
    group_keys = [
        "source_file",
        F.col("later").alias("loaded_at"),
        *rate_keys,
        "previous_loaded_at",
    ]
    return (
        filter_priced_rows(
            join_lookup(charges, checkpoint_and_measure(pairs_by_load), load_keys)
        )
        .fillna("", rate_keys)
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(~is_new, F.col("price"))).alias("old_price"),
            F.min(F.when(is_new, F.col("price"))).alias("new_price"),
        )
        .where(~old_price.eqNullSafe(new_price))
        .select(
            *load_keys,
            *rate_keys,
            "previous_loaded_at",
            change_kind.alias("change_kind"),
            old_price,
            new_price
        )
    )


def estimate_quantiles(charges: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate ``PRICE_QUANTILES`` per code with a relative rank error of at most 1/``accuracy``."""
    percentiles = F.percentile_approx(
        to_units(F.col("price")), list(PRICE_QUANTILES.values()), accuracy
    )
    quantile_columns = (
        (F.col("found")[index].cast("DECIMAL(18)") / UNITS_PER_DOLLAR)
        .cast(AMOUNT_TYPE)
        .alias(name)
        for index, name in enumerate(PRICE_QUANTILES)
    )
    return (
        filter_priced_rows(charges, "code")
        .groupBy("code")
        .agg(F.count("*").alias("price_count"), percentiles.alias("found"))
        .select("code", "price_count", *quantile_columns)
    )
