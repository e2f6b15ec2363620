"""Tests that Python UDF input size is bounded regardless of Spark's batch size."""

import pyarrow as pa
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import (
    BATCH_BYTES_SETTING,
    apply_per_batch,
    apply_per_row,
)
from tests.support import settings


def test_multi_row_udf_batches_are_limited_to_one_megabyte(spark):
    def get_batch_stats(ids, texts):
        return pa.array(
            [[row_id, len(texts), texts.nbytes] for row_id in ids.to_pylist()]
        )

    text_col = F.repeat(
        F.lit("x"), F.when(F.col("id") == 7, 3 << 20).otherwise(100_000)
    )
    stats_col = apply_per_batch(get_batch_stats, pa.list_(pa.int64()), "id", text_col)
    batch_stats = [
        row[0] for row in spark.range(0, 100, 1, 1).select(stats_col).collect()
    ]

    assert [row_id for row_id, _, _ in batch_stats] == list(range(100))
    assert all(
        num_rows == 1 or size_bytes <= 1 << 20
        for _, num_rows, size_bytes in batch_stats
    )


def test_worker_buffer_size_is_bounded_for_large_partitions(spark):
    def get_buffer_size(texts):
        return pa.repeat(texts.get_total_buffer_size(), len(texts))

    df = spark.range(0, 400, 1, 1).select(
        F.lpad(F.col("id"), 100_000, "x").alias("text")
    )
    buffer_sizes = [
        row[0]
        for row in df.select(
            apply_per_batch(get_buffer_size, pa.int64(), "text")
        ).collect()
    ]
    assert len(buffer_sizes) == 400 and max(buffer_sizes) < 5 << 20


def test_preserves_user_configured_batch_size(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "12345678"}):
        apply_per_row(str, pa.string(), "id")
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345678"


def test_supports_multiple_udfs_in_one_select(spark):
    doubled_col = apply_per_row(lambda x: 2 * x, pa.int64(), "id")
    string_col = apply_per_row(str, pa.string(), "id")
    chained_col = apply_per_row(str, pa.string(), doubled_col)
    result_df = spark.range(1, 3).select(doubled_col, string_col, chained_col)
    assert result_df.collect() == [(2, "1", "2"), (4, "2", "4")]
