"""Distributed file listing and reading using PyArrow file systems.

Spark's built-in file sources ignore names that start with a dot or underscore, cannot open names
containing a colon, hold the entire listing on the driver, and either fail on a bad file or skip it
silently. Hospitals control their own file names, so deliveries are read with PyArrow instead.
"""

import posixpath
import re
from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.joins import spread

SPLIT_BYTES_SETTING = "spark.chargeloom.bytesPerSplit"
DEFAULT_SPLIT_BYTES = 16 << 20

# Error message prefix for unreadable files. These failures may be transient.
UNREADABLE_FILE_ERROR = "Unreadable file"

# Folder for the jobs' internal files. This is the only name excluded from listings.
INTERNAL_DIR = ".chargeloom"

FILE_ERRORS = (OSError, pa.ArrowException)

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
)
_ENTRY_COLUMNS = "path STRING, size_bytes BIGINT, modified BIGINT"
_LINE_COLUMNS = (
    "file_id BIGINT, line_no BIGINT, line_bytes BINARY, is_last BOOLEAN, error STRING"
)
_LOST_FILE_PATTERN = re.compile(
    rf"File (-?[0-9]+) was lost\. ({UNREADABLE_FILE_ERROR}: .*)"
)

_PARALLEL_LISTING_THRESHOLD = 32
_READ_ATTEMPTS = 3
_READ_AHEAD_BYTES = 1 << 16
_LINES_PER_SPLIT = 1 << 32


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    host, _, relative_path = path.removeprefix("//").partition("/")
    file_system, base = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return file_system, posixpath.join(base, relative_path)


def list_under(root: str, paths: DataFrame, recursive: bool = True) -> DataFrame:
    """List ``path``, ``size_bytes`` and ``modified_at`` for each file at or under ``paths``.

    Paths are relative to ``root``, and missing paths are ignored. Once a few dozen folders are
    pending, they are distributed across tasks. ``paths`` may be a streaming DataFrame.
    """
    null_bigint = F.lit(None).cast("bigint")
    entries = paths.select(
        "path", null_bigint.alias("size_bytes"), null_bigint.alias("modified")
    )
    max_pending = _PARALLEL_LISTING_THRESHOLD if recursive else 0
    entries = entries.mapInArrow(
        partial(_list_folders, root, max_pending), _ENTRY_COLUMNS
    )
    if recursive:
        entries = spread(entries, "path").mapInArrow(
            partial(_list_folders, root, np.inf), _ENTRY_COLUMNS
        )
    modified_at = F.timestamp_millis("modified").alias("modified_at")
    return entries.where("size_bytes IS NOT NULL").select(
        "path", "size_bytes", modified_at
    )


def read_lines(files: DataFrame, lenient: bool = False) -> DataFrame:
    """Read the lines of ``files``, using their ``file_path``, ``size_bytes`` and ``modified_at``.

    Large files are split and read in parallel. A file that is unreadable or has changed since it
    was listed fails the job with an error that ``parse_lost_file_error`` recognizes. If ``lenient``
    is true, a row with ``error`` set is returned instead.
    """
    split_size = int(
        files.sparkSession.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES))
    )
    split_numbers = F.sequence(F.lit(0), F.expr(f"(size_bytes - 1) DIV {split_size}"))
    splits = files.where("size_bytes > 0").select(
        "file_id",
        F.explode(split_numbers).alias("split_no"),
        "file_path",
        "size_bytes",
        F.unix_millis("modified_at"),
    )
    read_partition = partial(_read_splits, split_size, lenient)
    return spread(splits, "file_id", "split_no").mapInArrow(
        read_partition, _LINE_COLUMNS
    )


def parse_lost_file_error(error: Exception) -> tuple[int, str] | None:
    """Return the ``file_id`` and message of a ``read_lines`` failure, or None for other errors."""
    match = _LOST_FILE_PATTERN.search(str(error))
    return (int(match[1]), match[2]) if match else None


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _list_folders(
    root: str, enough: float, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Expand entries with a null size into the files at or under them, breadth-first.

    Once more than ``enough`` folders are pending, they are emitted without being expanded.
    """
    file_system, base = resolve_file_system(root)
    for batch in batches:
        is_file = batch["size_bytes"].is_valid()
        yield batch.filter(is_file).cast(_ENTRY_SCHEMA)
        for start_path in batch["path"].filter(pc.invert(is_file)).to_pylist():
            pending = deque([start_path])
            while pending:
                entries = _entries(file_system, base.rstrip("/"), pending.popleft())
                pending.extend(
                    entry["path"] for entry in entries if entry["size_bytes"] is None
                )
                output_rows = [
                    entry for entry in entries if entry["size_bytes"] is not None
                ]
                if len(pending) > enough:
                    output_rows += ({"path": folder} for folder in pending)
                    pending.clear()
                yield pa.RecordBatch.from_pylist(output_rows, _ENTRY_SCHEMA)


def _entries(file_system: fs.FileSystem, base: str, path: str) -> list[dict]:
    infos = [file_system.get_file_info(f"{base}/{path}")]
    if infos[0].type == fs.FileType.Directory:
        infos = file_system.get_file_info(
            fs.FileSelector(infos[0].path, allow_not_found=True)
        )
    entries = (
        {
            "path": _get_entry_path(info)[len(base) + 1 :],
            "size_bytes": info.size,
            "modified": _get_mtime_millis(info),
        }
        for info in infos
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    # Sort so that a retried task emits the same folders as its first attempt.
    sorted_entries = sorted(entries, key=lambda entry: entry["path"])
    return [
        entry
        for entry in sorted_entries
        if posixpath.basename(entry["path"]) != INTERNAL_DIR
    ]


def _get_entry_path(info: fs.FileInfo) -> str:
    """Return the path, replacing invalid UTF-8 so the file is listed and reported as unreadable."""
    try:
        return info.path
    except UnicodeDecodeError as error:
        return error.object.decode(errors="replace")


def _get_mtime_millis(info: fs.FileInfo) -> int:
    return (info.mtime_ns or 0) // 10**6


def _read_splits(
    size: int, lenient: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for file_id, split_no, uri, *version in iter_batch_rows(batches):
        for _ in range(_READ_ATTEMPTS):
            try:
                lines, reached_eof = _read_split_lines(
                    uri, version, split_no * size, size
                )
                error = None
                break
            except FILE_ERRORS as exc:
                lines, reached_eof = pa.nulls(1, pa.binary()), False
                error = f"{UNREADABLE_FILE_ERROR}: {exc}"
        if error and not lenient:
            raise OSError(f"File {file_id} was lost. {error}")
        line_indexes = np.arange(len(lines))
        yield pa.record_batch(
            {
                "file_id": np.full(len(lines), file_id),
                "line_no": split_no * _LINES_PER_SPLIT + line_indexes,
                "line_bytes": lines,
                "is_last": (line_indexes == len(lines) - 1) & reached_eof,
                "error": pa.repeat(pa.scalar(error, pa.string()), len(lines)),
            }
        )


def _read_split_lines(
    uri: str, version: list[int], start: int, size: int
) -> tuple[pa.Array, bool]:
    """Return the lines starting in bytes ``[start, start + size)`` and whether EOF was reached."""
    file_system, path = resolve_file_system(uri)
    with file_system.open_input_file(path) as file:
        file.seek(max(start - 1, 0))
        previous_byte = file.read(1) if start else b"\n"
        chunks = [(previous_byte + file.read(size)).partition(b"\n")[2]]
        position = file.tell()
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            chunks.append(b"".join(file.read(_READ_AHEAD_BYTES).partition(b"\n")[:2]))
            position += len(chunks[-1])
    current_info = file_system.get_file_info(path)
    if [current_info.size, _get_mtime_millis(current_info)] != version:
        raise OSError("it has changed since it was listed")
    data = b"".join(chunks)
    data_array = pa.array([data.removesuffix(b"\n")] if data else [], pa.binary())
    return pc.split_pattern(data_array, b"\n").values, position == current_info.size
