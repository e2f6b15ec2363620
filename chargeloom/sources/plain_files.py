"""Write and copy files with data-dependent names, which Spark's writers do not support.

Tasks write to a temporary file in the internal folder and rename it on completion, so retries never
leave partial output. Write errors are reported per file and do not affect other files.
"""

import hashlib
import itertools
import operator
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.reporting import LOGGER
from chargeloom.scaling.checkpoints import Measured, checkpoint_and_measure
from chargeloom.scaling.joins import spread
from chargeloom.sources.file_systems import (
    INTERNAL_DIR,
    FILE_ERRORS,
    resolve_file_system,
    iter_batch_rows,
)
from chargeloom.sources.hadoop import HadoopPath

_BUFFER_BYTES = 1 << 20
_WRITE_RESULT_COLUMNS = (
    "file_id BIGINT, write_error STRING, copied_bytes BIGINT, sha256 STRING"
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "write_error": pa.string(),
        "copied_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)


def get_current_output_path(folder: str) -> str:
    """Return the path of a job's latest output. Spark also discovers it when reading ``folder``."""
    return f"{folder}/edition=current"


@contextmanager
def replacing_output(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``get_current_output_path(folder)`` on success.

    The previous output is archived in the internal folder, where it is hidden from readers.
    """
    run_id = f"{datetime.now(timezone.utc):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
    staging_path = HadoopPath(spark, f"{folder}/{INTERNAL_DIR}/incoming_{run_id}")
    yield str(staging_path)
    staging_path.create_folder()
    current_path = HadoopPath(spark, get_current_output_path(folder))
    if current_path.exists():
        current_path.rename_to(
            HadoopPath(spark, f"{folder}/{INTERNAL_DIR}/until_{run_id}")
        )
    staging_path.rename_to(current_path)
    LOGGER.info("Published %s", current_path)


def write_contents(chunks: DataFrame, folder: str) -> Measured:
    """Write the ``data`` for each ``destination`` under ``folder``, ordered by ``position``.

    Returns ``file_id`` and ``write_error`` for each failed file. Each destination is written by a
    single task, so callers should split large tables across several destinations.
    """
    root = str(HadoopPath(chunks.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged_chunks = iter_batch_rows(map(_concat_by_destination, batches))
        for (file_id, name), group in itertools.groupby(
            merged_chunks, operator.itemgetter(0, 1)
        ):
            try:
                _create(root, name, (data for _, _, data in group))
            except FILE_ERRORS as error:
                yield _build_result_batch(file_id=file_id, write_error=str(error))

    sorted_chunks = spread(chunks, "destination").sortWithinPartitions(
        "destination", "position"
    )
    failures = sorted_chunks.select("file_id", "destination", "data").mapInArrow(
        write_partition, _WRITE_RESULT_COLUMNS
    )
    return checkpoint_and_measure(
        failures.select("file_id", "write_error").dropDuplicates(["file_id"])
    )


def write_tables(rows: DataFrame, folder: str) -> Measured:
    """Write each row's ``cells`` as UTF-8 CSV in ``row_no`` order. See ``write_contents``.

    Nulls are written as empty fields and empty strings as two quotes.
    """
    position = F.col("row_no").alias("position")
    data = _format_csv_line("cells").alias("data")
    return write_contents(rows.select("file_id", "destination", position, data), folder)


def copy_files(
    files: DataFrame, folder: str, verify: bool = False, move: bool = False
) -> Measured:
    """Copy each ``file_path`` to its ``destination`` under ``folder``, byte for byte.

    Returns each ``file_id`` with its ``write_error``, if any, and counts errors in the ``failed``
    metric. If ``verify`` is true, each copy is read back to compute ``copied_bytes`` and
    ``sha256``. If ``move`` is true, files are renamed instead of copied, which only works within a
    single file system.
    """
    root = str(HadoopPath(files.sparkSession, folder))

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_id, name, source in iter_batch_rows(batches):
            try:
                if move:
                    _rename(source, _safe_join_path(root, name))
                else:
                    _create(root, name, _read_chunks(source))
                yield _build_result_batch(
                    file_id=file_id,
                    **(
                        _compute_checksum(_safe_join_path(root, name)) if verify else {}
                    ),
                )
            except FILE_ERRORS as error:
                yield _build_result_batch(file_id=file_id, write_error=str(error))

    copy_plan = spread(
        files.select("file_id", "destination", "file_path"), "destination"
    )
    return checkpoint_and_measure(
        copy_plan.mapInArrow(copy_partition, _WRITE_RESULT_COLUMNS),
        failed=F.count("write_error"),
    )


def _format_csv_line(cells_col: str) -> Column:
    quote = F.lit('"')

    def escape_cell(cell: Column) -> Column:
        quoted_cell = F.concat(quote, F.replace(cell, quote, F.lit('""')), quote)
        return F.when((cell == "") | cell.rlike(r'[,"\r\n]'), quoted_cell).otherwise(
            cell
        )

    return F.concat(
        F.array_join(F.transform(cells_col, escape_cell), ",", ""), F.lit("\n")
    ).cast("binary")


def _concat_by_destination(batch: pa.RecordBatch) -> pa.RecordBatch:
    offsets = np.append(0, pc.run_end_encode(batch["destination"]).run_ends).astype(
        np.int32
    )
    concatenated = pc.binary_join(pa.ListArray.from_arrays(offsets, batch["data"]), b"")
    return (
        batch.drop_columns("data")
        .take(offsets[:-1])
        .append_column("data", concatenated)
    )


def _build_result_batch(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], _WRITE_RESULT_SCHEMA)


def _safe_join_path(root: str, name: str) -> str:
    if ".." in name.split("/"):
        raise OSError(f"{name} lies outside the output folder")
    return f"{root}/{name}"


def _read_chunks(uri: str) -> Iterator[bytes]:
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_BUFFER_BYTES):
            yield chunk


def _compute_checksum(uri: str) -> dict:
    digest, size = hashlib.sha256(), 0
    for chunk in _read_chunks(uri):
        digest.update(chunk)
        size += len(chunk)
    return {"copied_bytes": size, "sha256": digest.hexdigest()}


def _create(root: str, name: str, content: Iterable[bytes]) -> None:
    file_system, path = resolve_file_system(_safe_join_path(root, name))
    temp_path = resolve_file_system(f"{root}/{INTERNAL_DIR}/{uuid.uuid4().hex}")[1]
    chunks = iter(content)
    # Read the first chunk now, so a source that cannot be opened fails before anything is created.
    first_chunk = next(chunks, b"")
    for file_path in (temp_path, path):
        file_system.create_dir(posixpath.dirname(file_path))
    with file_system.open_output_stream(temp_path, None) as stream:
        stream.writelines(itertools.chain([first_chunk], chunks))
    file_system.move(temp_path, path)


def _rename(source: str, destination: str) -> None:
    (src_fs, src_path), (dst_fs, dst_path) = resolve_file_system(
        source
    ), resolve_file_system(destination)
    if src_fs != dst_fs:
        raise OSError("a file cannot be moved to another file system")
    # Keep task retries idempotent: skip the move if an earlier attempt already completed it.
    if (
        dst_fs.get_file_info(src_path).is_file
        or not dst_fs.get_file_info(dst_path).is_file
    ):
        dst_fs.move(src_path, dst_path)
