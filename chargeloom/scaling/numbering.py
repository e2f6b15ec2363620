"""Row numbers and running totals within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    get_group_limit,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.session import get_shuffle_partitions


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per group, including the current row.

    A plain window would sort a whole group in one task, so it is used only when the entire input
    is within the group limit. Larger inputs are range-partitioned in sort order. Each range is
    summed independently, then offset by the group's total from the preceding ranges.
    The keys must not be null.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    if metrics["rows"] <= get_group_limit(df.sparkSession):
        return checkpointed_df.withColumn(
            output_col, _cumulative_sum(value, keys, order_by)
        )

    num_ranges = get_shuffle_partitions(df.sparkSession)
    range_keys = [*keys, "_range"]
    partitioned_df = checkpointed_df.repartitionByRange(num_ranges, *keys, *order_by)
    with_range_df = checkpoint(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    total = F.col("total")
    offsets_df = (
        with_range_df.groupBy(*range_keys)
        .agg(F.sum(value).alias("total"))
        .select(
            *range_keys,
            (_cumulative_sum(total, keys, ["_range"]) - total).alias("_carried"),
        )
        .where("_carried != 0")
    )
    local_sum = _cumulative_sum(value, range_keys, order_by)
    summed_df = with_range_df.repartitionById(num_ranges, "_range").withColumn(
        output_col, local_sum
    )
    joined_df = join_lookup(
        summed_df, checkpoint_and_measure(offsets_df), range_keys, "left"
    )
    return joined_df.select(
        *df.columns, (F.zeroifnull("_carried") + F.col(output_col)).alias(output_col)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group."""
    return running_total(df, keys, order_by, F.lit(1), output_col)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add each column's lagged value as ``previous_<column>``, dropping each group's first row."""
    numbered_df = with_row_number(df, keys, order_by, "_place")
    lagged_df = numbered_df.select(
        *keys,
        (F.col("_place") + 1).alias("_place"),
        *(F.col(name).alias(f"previous_{name}") for name in columns),
    )
    return join_unique(numbered_df, lagged_df, [*keys, "_place"]).drop("_place")


def _cumulative_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
