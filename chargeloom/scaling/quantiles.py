"""Exact quantiles for groups of any size.

The quantile at fraction p of n values is interpolated at zero-based position p(n-1).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import (
    Measured,
    get_group_limit,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup
from chargeloom.scaling.numbering import running_total

_SIZE_BUCKETS = 1 << 14


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    *aggregates: Column,
    copies: str | None = None,
    all_small: bool = False,
) -> DataFrame:
    """Group by ``keys`` and compute the exact ``median`` of ``value`` along with ``aggregates``.

    Groups within the group limit are collected and sorted in one task. Larger groups are never
    collected: their distinct values are counted and ranked across tasks. Neither the keys nor
    ``value`` may be null. ``copies`` optionally names a column of frequency weights.

    The input is scanned several times, so it should be materialized and ideally pre-aggregated.
    Set ``all_small`` to scan it only once if every group fits (see ``groups_within_limit``).
    """
    weight = F.col(copies) if copies else F.lit(1)
    weighted_df = df.withColumns({"value": value.cast("double"), "_copies": weight})
    sizes_df = weighted_df.groupBy(*keys).agg(
        F.sum("_copies").alias("group_size"), F.count("*").alias("count")
    )
    is_large = F.col("group_size") > get_group_limit(df.sparkSession)
    if (
        not all_small
        and (large_groups := checkpoint_and_measure(sizes_df.where(is_large))).rows
    ):
        large_medians = _ranked_medians(weighted_df, large_groups, keys)
        weighted_df = join_lookup(
            weighted_df, large_medians, keys, "left", large_groups.frame
        )
    else:
        weighted_df = weighted_df.withColumn("_ranked", F.lit(None).cast("double"))

    values = F.when(
        F.isnull("_ranked"), F.array_repeat("value", F.col("_copies").cast("int"))
    )
    aggregated_df = weighted_df.groupBy(*keys).agg(
        *aggregates,
        F.first("_ranked").alias("_ranked"),
        F.sort_array(F.flatten(F.collect_list(values))).alias("_sorted"),
    )
    size = F.size("_sorted")
    lower, upper = (
        F.get("_sorted", F.shiftright(rank, 1)) for rank in (size - 1, size)
    )
    median = F.coalesce("_ranked", (lower + upper) / 2)
    return aggregated_df.withColumn("median", median).drop("_ranked", "_sorted")


def groups_within_limit(counts_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return True only if every group's total ``count`` is within the group limit.

    Keys are hashed into a fixed number of buckets to minimize the shuffle, so collisions can
    cause false negatives.
    """
    buckets = counts_df.groupBy(F.pmod(F.xxhash64(*keys), _SIZE_BUCKETS))
    sizes_df = buckets.agg(F.sum("count").alias("size"))
    return sizes_df.where(
        F.col("size") > get_group_limit(counts_df.sparkSession)
    ).isEmpty()


def rank_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative counts that ``tallied_quantile`` requires.

    The input must have ``value``, ``count`` and ``group_size`` columns.
    """
    return running_total(counts_df, keys, ["value"], F.col("count"), "_values_so_far")


def tallied_quantile(fraction: float) -> Column:
    """Aggregate a group of ``rank_value_counts`` rows to its exact quantile at ``fraction``."""
    position = (F.col("group_size") - 1) * fraction
    lower, upper = (
        F.min(F.when(F.col("_values_so_far") > rank, F.col("value"))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    return lower + F.first(position % 1) * (upper - lower)


def _ranked_medians(
    weighted_df: DataFrame, groups: Measured, keys: Sequence[str]
) -> Measured:
    values_df = weighted_df.select(*keys, "value", "_copies")
    joined_df = join_lookup(values_df, groups, keys, tallies=groups.frame)
    counts_df = joined_df.groupBy(*keys, "group_size", "value").agg(
        F.sum("_copies").alias("count")
    )
    ranked_df = rank_value_counts(counts_df, keys)
    return checkpoint_and_measure(
        ranked_df.groupBy(*keys).agg(tallied_quantile(0.5).alias("_ranked"))
    )
