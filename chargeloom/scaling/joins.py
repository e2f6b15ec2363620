"""Joins that choose a strategy from measured sizes instead of planner estimates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import Measured
from chargeloom.session import get_setting_bytes, get_shuffle_partitions

# Maximum number of keys salted across all partitions. Any other key holds less than 1/256 of
# the rows, and AQE splits it further if it is still too large.
MAX_SALTED_KEYS = 256

# Cap on the size-based partition count; beyond it, the tracking overhead is too high.
MAX_SIZED_PARTITIONS = 100_000
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def join_lookup(
    rows: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "inner",
    tallies: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` without sending all rows of a hot key to one task.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    hot keys salted and their lookup rows replicated for every salt value. ``how`` must be
    inner, left, left_semi or left_anti.

    Detecting hot keys takes an extra pass over ``rows`` unless the caller provides ``tallies``:
    a materialized table whose ``count``, summed by ``keys``, gives the row count per join key.
    """
    if lookup.fits_broadcast:
        return rows.join(F.broadcast(lookup.frame), list(keys), how)

    if tallies is None:
        tallies = rows.select(*keys, F.lit(1).alias("count"))
    # Salt by partition ID: it splits up exact duplicates, unlike a row hash, and is stable on retry.
    num_salts = F.when(
        _is_hot_key(tallies, keys), get_shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = lookup.frame.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_unique(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables with unique keys: there is no skew, but both may be large."""
    return left_df.join(right_df.hint("merge"), list(keys), how)


def spread(rows: DataFrame, *keys: str, size_bytes: int = 0) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions before CPU-heavy work on small data.

    AQE sizes partitions by bytes and would coalesce such work into too few tasks. It also never
    adds partitions, so a known ``size_bytes`` raises the count to meet the advisory partition size.
    """
    spark = rows.sparkSession
    required_partitions = -(
        -size_bytes // get_setting_bytes(spark, _PARTITION_BYTES_SETTING)
    )
    num_partitions = max(
        get_shuffle_partitions(spark), min(required_partitions, MAX_SIZED_PARTITIONS)
    )
    return rows.repartition(num_partitions, *keys)


def force_repartition(rows: DataFrame, key: str) -> DataFrame:
    """Repartition rows just grouped by ``key``, where Spark would optimize ``spread`` away."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), F.xxhash64(key))


def _is_hot_key(tallies: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for keys that would each fill more than half of an average partition."""
    key_hash = F.xxhash64(*keys)
    observation = Observation()
    counts_df = tallies.groupBy(key_hash.alias("key_hash")).agg(
        F.sum("count").alias("rows")
    )
    observed_df = counts_df.observe(observation, F.sum("rows").alias("rows"))
    top_keys = observed_df.orderBy(F.desc("rows")).take(MAX_SALTED_KEYS)
    if not top_keys:
        return F.lit(False)
    skew_threshold = observation.get["rows"] / (
        2 * get_shuffle_partitions(tallies.sparkSession)
    )
    return key_hash.isin(
        [key.key_hash for key in top_keys if key.rows > skew_threshold]
    )
