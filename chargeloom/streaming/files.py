"""Validate and ingest files as they arrive in a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chargeloom.plans.folder_job import FolderJob
from chargeloom.streaming.runner import start_foreach_batch


def start_folder_job(
    job: FolderJob, watch: bool = False, files_per_commit: int | None = None
) -> StreamingQuery:
    """Start a stream that runs a validation or ingest job once on each new or modified file.

    Each micro-batch opens only its own files, and replays are idempotent because the job skips
    processed files. The source does not re-emit a file that failed to read, so the job receives the
    full folder listing while any such file needs a retry.
    """
    job.refresh()
    needs_retry = job.has_unread_files()

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal needs_retry
        if needs_retry or not batch_df.isEmpty():
            files = (
                job.folder.list_files()
                if needs_retry
                else job.folder.identify(batch_df)
            )
            counts = job.finish(files, files_per_group=files_per_commit)
            needs_retry = watch and counts["failed"] > 0 and job.has_unread_files()

    return start_foreach_batch(
        job.folder.arrivals(), f"{job.ledger.folder}/_arrivals", process_batch, watch
    )
