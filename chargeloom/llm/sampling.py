"""Bounded hash-based training samples whose single-node cost does not grow with the data.

A plain top-k by hash would gather the smallest hashes of every partition on one node. To avoid
this, rows are first filtered map-side down to a small multiple of the sample size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING_FACTOR = 4
_HASH_RANGE = 1 << 53


def is_sample_candidate(
    hash_col: Column, sample_size: int, population_size: Column
) -> Column:
    """Return whether a row's hash passes the pre-filter for a sample of ``sample_size`` rows."""
    return (
        F.pmod(hash_col, F.lit(_HASH_RANGE)) / _HASH_RANGE * population_size
        < _OVERSAMPLING_FACTOR * sample_size
    )


def hash_sample(df: DataFrame, hash_col: Column, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` rows, deduplicated on ``hash_col``."""
    candidates = df.where(is_sample_candidate(hash_col, sample_size, F.lit(df.count())))
    deduplicated = candidates.withColumn("_choice", hash_col).dropDuplicates(
        ["_choice"]
    )
    return deduplicated.orderBy("_choice").limit(sample_size).drop("_choice")
