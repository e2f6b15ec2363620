"""Price statistics and comparisons by canonical payer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import (
    count_prices,
    filter_priced_rows,
    with_valid_amounts,
)
from chargeloom.functions.amounts import to_dollars, to_units
from chargeloom.functions.dates import utc_date
from chargeloom.functions.text import trim
from chargeloom.payers.dictionary import PayerDictionary
from chargeloom.payers.matching import with_canonical_payer
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.scaling.joins import join_unique
from chargeloom.scaling.quantiles import aggregate_with_median
from chargeloom.session import create_local_df

# Sketches of 2^12 registers have a standard error of 1.6%.
HLL_LG_CONFIG_K = 12


def compute_price_stats(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Compute price and file counts, price range, mean and exact median per code and payer."""
    price_counts = count_prices(charges, "code")
    keys = ["code", "payer"]
    prices = with_canonical_payer(price_counts, price_counts, dictionary)
    total = F.sum(F.col("price") * F.col("count").cast("DECIMAL(15, 0)"))
    stats = aggregate_with_median(
        prices,
        keys,
        to_units(F.col("price")),
        F.sum("count").alias("price_count"),
        F.min("price").alias("min_price"),
        (total.cast("double") / F.sum("count")).alias("mean_price"),
        F.max("price").alias("max_price"),
        copies="count",
    )
    file_counts = prices.groupBy(keys).agg(
        F.count_distinct("source_file").alias("file_count")
    )
    median_price = to_dollars(F.col("median")).alias("median_price")
    return join_unique(stats, file_counts, keys).select(
        *keys,
        "price_count",
        "file_count",
        "min_price",
        "mean_price",
        median_price,
        "max_price",
    )


def build_price_matrix(
    charges: DataFrame, dictionary: PayerDictionary, codes: Sequence[str]
) -> DataFrame:
    """Pivot median prices to one row per matched payer and one ``code_N`` column per code."""
    price_counts = count_prices(charges.where(F.col("code").isin(*codes)))
    prices = with_canonical_payer(price_counts, price_counts, dictionary)
    medians = aggregate_with_median(
        prices.where("payer_canonical IS NOT NULL"),
        ["payer_canonical", "code"],
        to_units(F.col("price")),
        copies="count",
    )
    return (
        medians.groupBy("payer_canonical")
        .pivot("code", list(codes))
        .agg(F.max(to_dollars(F.col("median"))))
        .toDF("payer_canonical", *(f"code_{code}" for code in codes))
    )


def compare_with_cash(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Compute how often cash is cheaper and the median negotiated-to-cash ratio per payer."""
    with_cash = with_valid_amounts(filter_priced_rows(charges), "cash").where(
        "cash IS NOT NULL"
    )
    price_pairs = checkpoint(
        with_cash.select("source_file", "payer_name", "price", "cash")
    )
    price, cash = F.col("price"), F.col("cash")
    return aggregate_with_median(
        with_canonical_payer(price_pairs, price_pairs, dictionary),
        ["payer"],
        to_units(price) / to_units(cash),
        F.count("*").alias("compared_rows"),
        F.count_if(cash < price).alias("cash_cheaper_rows"),
        (F.count_if(cash < price) / F.count("*")).alias("cash_cheaper_share"),
        F.count_distinct(F.when(cash < price, F.col("source_file"))).alias(
            "cash_cheaper_files"
        ),
    ).withColumnRenamed("median", "median_ratio")


def compare_payer_pairs(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Compare each pair of canonical payers on their lowest prices per service (file and code).

    A service has at most one rate per canonical payer, so its pair count is bounded by the
    dictionary size rather than the data volume. Pairs are partially aggregated before the shuffle.
    """
    service_rates = (
        with_canonical_payer(filter_priced_rows(charges, "code"), charges, dictionary)
        .where("payer_canonical IS NOT NULL")
        .groupBy("source_file", "code", "payer")
        .agg(to_units(F.min("price")).alias("rate"))
        .groupBy("source_file", "code")
        .agg(F.sort_array(F.collect_list(F.struct("payer", "rate"))).alias("rates"))
    )
    remaining_rates = F.slice("rates", F.col("place") + 2, F.size("rates"))
    rate_a, rate_b = F.col("a.rate"), F.col("b.rate")
    return (
        service_rates.select("rates", F.posexplode("rates").alias("place", "a"))
        .select("a", F.explode(remaining_rates).alias("b"))
        .groupBy(F.col("a.payer").alias("payer_a"), F.col("b.payer").alias("payer_b"))
        .agg(
            F.count("*").alias("shared_services"),
            F.count_if(rate_a < rate_b).alias("a_lower"),
            F.count_if(rate_a > rate_b).alias("b_lower"),
            F.count_if(rate_a == rate_b).alias("equal_rates"),
            F.exp(F.avg(F.log(rate_a / rate_b))).alias("rate_ratio"),
        )
    )


def roll_up_methodologies(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Roll up row counts, file counts and mean price by payer, methodology and setting.

    ``depth`` identifies the subtotal level.
    """

    def normalize_label(column: str) -> Column:
        return F.coalesce(F.nullif(F.lower(trim(column)), F.lit("")), F.lit("(none)"))

    dimensions = ["payer", "methodology", "setting"]
    file_totals = (
        with_canonical_payer(with_valid_amounts(charges, "price"), charges, dictionary)
        .withColumnRenamed("standard_charge_methodology", "methodology")
        .groupBy(*dimensions, "source_file")
        .agg(
            F.count("*").alias("rows"),
            F.count("price").alias("prices"),
            F.sum("price").alias("total"),
        )
        .withColumns(
            {name: normalize_label(name) for name in ("methodology", "setting")}
        )
    )
    # A zero-count placeholder row ensures a grand total even when there are no charges.
    placeholder = create_local_df(
        charges.sparkSession, [(0, 0)], "rows BIGINT, prices BIGINT"
    )
    return (
        file_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("rows").alias("charge_rows"),
            F.count_distinct("source_file").alias("file_count"),
            F.sum("prices").alias("priced_rows"),
            F.try_divide(F.sum("total").cast("double"), F.sum("prices")).alias(
                "mean_price"
            ),
        )
        .where("charge_rows > 0 OR depth = 0")
        .fillna("(all)")
        .select(
            "depth",
            *dimensions,
            "charge_rows",
            "file_count",
            "priced_rows",
            "mean_price",
        )
    )


def estimate_coverage(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Count rows and estimate distinct files, codes and services per payer, monthly and overall.

    Monthly HyperLogLog sketches are merged for the 'all' row, so the charges are read once.
    """
    has_code = F.isnotnull("code")
    key_hashes = {
        "file_count": F.xxhash64("source_file"),
        "code_count": F.when(has_code, F.xxhash64("code")),
        "service_count": F.when(has_code, F.xxhash64("source_file", "code")),
    }
    sketches = (
        F.hll_sketch_agg(key_hash, HLL_LG_CONFIG_K).alias(name)
        for name, key_hash in key_hashes.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in key_hashes
    )
    return (
        with_canonical_payer(charges, charges, dictionary)
        .groupBy("payer", F.trunc(utc_date("loaded_at"), "month").alias("month"))
        .agg(F.count("*").alias("rows"), *sketches)
        .withColumn("load_month", F.date_format("month", "yyyy-MM"))
        .groupingSets([["payer", "load_month"], ["payer"]], "payer", "load_month")
        .agg(F.sum("rows").alias("charge_rows"), *estimates)
        .fillna("all")
    )
