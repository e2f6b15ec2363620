"""Helpers for starting streaming queries: triggers, checkpoints and micro-batch handlers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.session import create_local_df, set_defaults
from chargeloom.sources.tables import SCHEMAS

WATCH_INTERVAL = "30 seconds"

# File sources stop tracking files older than maxFileAge; this value effectively disables the limit.
UNLIMITED_FILE_AGE = "36500d"

# State never expires, so store it on disk in RocksDB and checkpoint only each batch's changes,
# unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def build_stream_writer(
    stream: DataFrame, output_folder: str, watch: bool
) -> DataStreamWriter:
    """Build a writer with a processing-time trigger if ``watch``, else an available-now trigger.

    The checkpoint is stored in the output table's folder so that the two are deleted together.
    """
    set_defaults(stream.sparkSession, STATE_DEFAULTS)
    trigger = {"processingTime": WATCH_INTERVAL} if watch else {"availableNow": True}
    writer = stream.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_folder}/_stream")


def start_foreach_batch(
    stream: DataFrame,
    output_folder: str,
    batch_handler: Callable[[DataFrame], object],
    watch: bool,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's updated rows to ``batch_handler``.

    Delivery is at-least-once: a batch may be replayed after a failure. The batch is evaluated
    exactly once per attempt, as stateful operators require, and is rebound to the session that
    started the stream, where adaptive query execution applies.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_handler(
            create_local_df(stream.sparkSession, [], batch_df.schema).union(
                checkpoint(batch_df)
            )
        )

    writer = build_stream_writer(stream, output_folder, watch).outputMode("update")
    return writer.foreachBatch(process_batch).start()
