"""Count payer spellings and their normalized names.

Rows are always deduplicated by spelling first, so text is normalized once per spelling rather
than once per charge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import with_columns_once
from chargeloom.functions.payer_names import normalize_name
from chargeloom.scaling.checkpoints import checkpoint_with_metrics


def with_normalized_name(spellings: DataFrame) -> DataFrame:
    """Add ``payer_norm``, the normalized ``payer_name``."""
    return with_columns_once(spellings, payer_norm=normalize_name("payer_name"))


def count_spellings(charges: DataFrame) -> DataFrame:
    """Count charge rows per ``payer_name``, including null, and add ``payer_norm``."""
    spellings = with_normalized_name(charges.groupBy("payer_name").count())
    return spellings.selectExpr("payer_name", "payer_norm", "count AS charge_rows")


def count_normalized_names(charges: DataFrame) -> DataFrame:
    """Count charge rows per ``payer_norm``, treating a null name as the empty string."""
    spellings = count_spellings(charges)
    return spellings.groupBy("payer_norm").agg(
        F.sum("charge_rows").alias("charge_rows")
    )


def frequent_normalized_names(
    charges: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Return the normalized names found in at least ``1 / support_denominator`` of the rows.

    Empty names are excluded from both the result and the total. Counting by spelling already uses
    map-side aggregation, so a sketch would save nothing and ``estimated_rows`` is exact.
    """
    name_counts, metrics = checkpoint_with_metrics(
        count_normalized_names(charges).where("payer_norm != ''"),
        total=F.sum("charge_rows"),
    )
    total = F.lit(metrics["total"]).cast("bigint")
    return name_counts.where(
        F.col("charge_rows") * support_denominator >= total
    ).select(
        "payer_norm",
        F.col("charge_rows").alias("estimated_rows"),
        total.alias("total_rows"),
    )
