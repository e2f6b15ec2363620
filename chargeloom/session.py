"""Spark session defaults and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Static settings that cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An ingest compiles more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the caller or the cluster.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Most delivered files are far smaller than Spark's default file open cost of 4 MB.
    "spark.sql.files.openCostInBytes": "256k",
    # Checkpoints inherit inflated size estimates, which would trigger needless filter subqueries.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    # JVM lowercasing matches ICU's and avoids seconds of ICU initialization per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("chargeloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply ``defaults`` for any settings that are not already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared directory for ``DataFrame.checkpoint``, configuring it if needed.

    On a cluster, ``spark.checkpoint.dir`` must point to a directory that all executors can access.
    Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlsplit(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir.rstrip("/")
    if current_dir is None:
        if not _is_local_mode(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chargeloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE should not coalesce.

    Local mode gains nothing from Spark's default of 200, so it defaults to one partition per core.
    """
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured = initial or spark.conf.get("spark.sql.shuffle.partitions", None)
    if not configured and _is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured or spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``64m`` in bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small local relation via Arrow. Reading a plain list would require a Spark job."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
