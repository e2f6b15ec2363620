"""Predict negotiated prices for unseen hospital files.

A negotiated price is usually a discount on the hospital's list price, so the log price is modelled
as an anchor (the list price, falling back to the cash price and then the code's median) plus
effects for the cash discount, payer and plan. Effects are fitted sequentially, each as the shrunken
mean of the residuals left by the previous ones.
"""

import math
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import (
    CHARGE_KEY_COLUMNS,
    filter_priced_rows,
    with_valid_amounts,
)
from chargeloom.models.holdout import Evaluated, evaluated, mark_training_files
from chargeloom.payers.forms import with_normalized_name
from chargeloom.payers.matching import count_spellings
from chargeloom.scaling.checkpoints import (
    Measured,
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup
from chargeloom.scaling.quantiles import aggregate_with_median

# Pseudo-count of zero-residual rows that shrinks each effect towards zero.
SHRINKAGE_ROWS = 10

# Amounts this far from the code's median in log space are treated as data errors, not anchors.
MAX_ANCHOR_DISTANCE = math.log(20)

# Larger residuals are clipped so that a misplaced decimal point cannot skew a whole group.
MAX_RESIDUAL = 3.0

# Number of buckets per unit of log cash discount.
DISCOUNT_STEPS = 10

_FEATURES = ("anchor_kind", "payer_form", "plan_form")
_ALL_CODES = "all"


def predict_prices(charges: DataFrame, cutoff: datetime) -> Evaluated:
    """Return a ``predicted_price`` for each priced row in files first loaded at or after ``cutoff``.

    Reports the mean absolute log error of the model and of a baseline that predicts each code's
    median. Predictions are null only when there is no training data.
    """
    amounts = with_valid_amounts(
        filter_priced_rows(mark_training_files(charges, cutoff)), "gross", "cash"
    )
    prices = checkpoint(
        amounts.select(*CHARGE_KEY_COLUMNS, "price", "gross", "cash", "is_training")
    )
    normalized = _with_normalized_names(prices)
    training = normalized.where("is_training")
    held_out = normalized.where("NOT is_training")
    medians = _median_prices(prices.where("is_training"))
    estimated = _with_anchor_estimate(held_out, medians)
    for feature, effects in _fit_effects(_with_anchor_estimate(training, medians)):
        estimated = _add_effect(estimated, feature, effects)

    predicted_price = F.exp("estimate").alias("predicted_price")
    predictions, metrics = checkpoint_with_metrics(
        estimated.select(*CHARGE_KEY_COLUMNS, "price", predicted_price, "baseline"),
        held_out_rows=F.count("*"),
        model_error=_mean_absolute_log_error("predicted_price"),
        baseline_error=_mean_absolute_log_error("baseline"),
    )
    return evaluated("Price predictor", predictions.drop("baseline"), metrics)


def _with_normalized_names(df: DataFrame) -> DataFrame:
    payer_names = checkpoint_and_measure(with_normalized_name(count_spellings(df)))
    return (
        join_lookup(df, payer_names, ["payer_name"], "left", payer_names.frame)
        .drop("count")
        .withColumns(
            {
                "payer_form": F.coalesce("payer_norm", F.lit("")),
                "plan_form": F.coalesce(F.lower("plan_name"), F.lit("")),
            }
        )
    )


def _median_prices(training: DataFrame) -> Measured:
    """Compute the ``median`` price per code ``scope``, with the ``overall`` median as a metric."""
    scope = F.explode(F.array(F.lit(_ALL_CODES), _code_scope())).alias("scope")
    prices = training.select(scope, "price").where("scope IS NOT NULL")
    return checkpoint_and_measure(
        aggregate_with_median(prices, ["scope"], F.col("price")),
        overall=F.max(F.when(F.col("scope") == _ALL_CODES, F.col("median"))),
    )


def _with_anchor_estimate(prices: DataFrame, medians: Measured) -> DataFrame:
    """Add the ``baseline``, an initial log price ``estimate`` and its ``anchor_kind``."""
    scoped = prices.withColumn("scope", _code_scope())
    baseline = F.coalesce("median", F.lit(medians.metrics["overall"]))
    log_gross, log_cash, log_baseline = map(F.log, ("gross", "cash", baseline))
    use_gross, use_cash = (
        F.abs(anchor - log_baseline) < MAX_ANCHOR_DISTANCE
        for anchor in (log_gross, log_cash)
    )
    discount_bucket = F.concat_ws(
        " ", F.lit("gross"), F.floor((log_cash - log_gross) * DISCOUNT_STEPS)
    )
    return join_lookup(scoped, medians, ["scope"], "left").withColumns(
        {
            "baseline": baseline,
            "anchor_kind": F.when(use_gross, discount_bucket)
            .when(use_cash, "cash")
            .otherwise("code"),
            "estimate": F.when(use_gross, log_gross)
            .when(use_cash, log_cash)
            .otherwise(log_baseline),
        }
    )


def _fit_effects(training: DataFrame) -> Iterator[tuple[str, Measured]]:
    """Yield each feature with a fitted ``effect`` per value, scanning the training data only once."""
    residual = F.log("price") - F.col("estimate")
    clipped = F.greatest(F.least(residual, F.lit(MAX_RESIDUAL)), F.lit(-MAX_RESIDUAL))
    group_stats = checkpoint(
        training.groupBy(*_FEATURES).agg(
            F.count("*").alias("rows"), F.avg(clipped).alias("target")
        )
    ).withColumn("estimate", F.lit(0.0))
    residual_sum = F.sum(F.col("rows") * (F.col("target") - F.col("estimate")))
    effect = (residual_sum / (F.sum("rows") + SHRINKAGE_ROWS)).alias("effect")
    for feature in _FEATURES:
        effects = checkpoint_and_measure(group_stats.groupBy(feature).agg(effect))
        yield feature, effects
        group_stats = _add_effect(group_stats, feature, effects)


def _add_effect(df: DataFrame, feature: str, effects: Measured) -> DataFrame:
    estimate = F.col("estimate") + F.zeroifnull("effect")
    joined = join_lookup(df, effects, [feature], "left")
    return joined.withColumn("estimate", estimate).drop("effect")


def _code_scope() -> Column:
    return F.concat(F.lit("code "), "code")


def _mean_absolute_log_error(prediction_col: str) -> Column:
    return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("price"))))
