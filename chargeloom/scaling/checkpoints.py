"""Checkpoints with size statistics, so downstream steps can plan from measured sizes."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chargeloom.columns import quoted
from chargeloom.session import get_setting_bytes, get_checkpoint_dir

GROUP_LIMIT_SETTING = "spark.chargeloom.maxRowsPerGroup"
DEFAULT_GROUP_LIMIT = 250_000

_FIELD_OVERHEAD_BYTES = 16
_BYTES_PER_TASK = 4 << 20

_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.Lock()


@dataclass(frozen=True)
class Measured:
    """A DataFrame checkpointed to shared storage, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size_bytes <= get_setting_bytes(
            self.frame.sparkSession, _BROADCAST_SETTING
        )

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame hinted for a join without skew: broadcast if it fits, else sort-merge."""
        return self.frame.hint("broadcast" if self.fits_broadcast else "merge")

    def narrowed(self, frame: DataFrame) -> "Measured":
        """Wrap a filter or projection of this DataFrame, keeping these sizes as upper bounds."""
        return replace(self, frame=frame)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared checkpoint directory so it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return _with_shuffle_cleanup(frame).checkpoint()


def checkpoint_partitioned(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` so that grouping by its partition keys needs no further shuffle.

    Spark loses the output partitioning of an adaptive plan, so AQE is disabled for this plan only.
    """
    get_checkpoint_dir(frame.sparkSession)
    planned_df = _with_shuffle_cleanup(frame.select("*"))
    with _SETTING_LOCK, _override_setting(
        frame.sparkSession, _ADAPTIVE_SETTING, "false"
    ):
        # Force physical planning now, so the setting is restored before execution starts.
        planned_df.rdd.getNumPartitions()
    return planned_df.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and return it with the named metrics, computed in the same pass."""
    observation = Observation()
    aggregates = (aggregate.alias(name) for name, aggregate in metrics.items())
    return checkpoint(frame.observe(observation, *aggregates)), observation.get


def checkpoint_and_measure(frame: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``frame``, computing its size and the named metrics in the same pass."""
    checkpointed_df, observed = checkpoint_with_metrics(
        frame,
        _rows=F.count("*"),
        _bytes=F.sum(_estimate_content_bytes(frame)),
        **metrics,
    )
    row_count = observed.pop("_rows")
    content_bytes = observed.pop("_bytes") or 0
    overhead_bytes = row_count * len(frame.columns) * _FIELD_OVERHEAD_BYTES
    size_bytes = content_bytes + overhead_bytes
    # Coalesce small results to avoid scheduling a task for every shuffle partition.
    num_partitions = max(
        size_bytes // _BYTES_PER_TASK,
        frame.sparkSession.sparkContext.defaultParallelism,
    )
    return Measured(
        checkpointed_df.coalesce(num_partitions), row_count, size_bytes, observed
    )


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key that a single task may sort or hold in memory."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def _with_shuffle_cleanup(frame: DataFrame) -> DataFrame:
    """Enable shuffle file cleanup for ``frame``, unless the session configures it explicitly.

    Shuffle files are unused after a checkpoint, but Spark would keep them until garbage collection.
    """
    conf = frame.sparkSession.conf
    with _SETTING_LOCK:
        if conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
            return frame
        conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return frame.select("*")
        finally:
            conf.unset(_SHUFFLE_CLEANUP_SETTING)


@contextmanager
def _override_setting(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(setting, None)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous_value)


def _estimate_content_bytes(frame: DataFrame) -> Column:
    """Estimate a row's variable-length bytes, counting nested values as twice their string size."""
    total_bytes = F.lit(0)
    for name, dtype in frame.dtypes:
        if dtype in ("string", "binary"):
            total_bytes += F.zeroifnull(F.octet_length(quoted(name)))
        elif dtype.startswith(("array", "map", "struct")):
            total_bytes += (
                F.zeroifnull(F.octet_length(F.col(quoted(name)).cast("string"))) * 2
            )
    return total_bytes
