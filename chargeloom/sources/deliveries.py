"""Access to delivered files and their lines, backed by tables or file storage."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.functions.encoding import LATIN_1, is_utf8
from chargeloom.functions.file_names import name_matches
from chargeloom.functions.text import is_blank, matches
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.scaling.joins import join_unique
from chargeloom.sources.file_systems import read_lines

# Number of lines in the head of a file. This is almost always enough to include the header.
HEAD_LINES = 16

_LINE_COLUMNS = ["file_id", "line_no", "line_bytes"]


@dataclass(frozen=True)
class Deliveries:
    """A set of delivered files.

    Attributes:
        files: One row per file, with ``file_id``, ``file_name``, ``landed_at``, ``first_line_no``,
            ``last_line_no``, ``read_error`` and ``record_budget``. Files with a non-null
            ``read_error`` should be skipped. ``record_budget`` is an optional record size limit:
            a larger record raises ``OversizedRecordsError`` instead of being assembled.
        openings: A superset of the lines that ``select_head_candidates`` returns for each file.
        reader: Returns the lines for a subset of ``files``. May include lines from other files.
    """

    files: DataFrame
    openings: DataFrame
    reader: Callable[[DataFrame], DataFrame]

    @classmethod
    def in_tables(cls, files: DataFrame, lines: DataFrame) -> "Deliveries":
        """Create deliveries from ``files`` and a table of their physical ``lines``."""
        return cls(
            _with_file_properties(files, lines, F.lit(None).cast("string")),
            lines,
            lambda _: lines,
        )

    @classmethod
    def in_storage(cls, files: DataFrame) -> "Deliveries":
        """Create deliveries that read each file from its ``file_path``. See ``read_lines``.

        A single pass detects unreadable files and checkpoints a few lines from each file.
        """
        lines = read_lines(files, lenient=True)
        sample_lines = checkpoint(
            select_head_candidates(lines, F.col("is_last"), F.isnull("error"))
        )
        return cls(
            checkpoint(_with_file_properties(files, sample_lines, F.max("error"))),
            sample_lines.where("error IS NULL").select(_LINE_COLUMNS),
            lambda readable_files: read_lines(readable_files).select(_LINE_COLUMNS),
        )

    @property
    def lines(self) -> DataFrame:
        """All lines, as ``file_id``, ``line_no`` (may have gaps) and raw ``line_bytes``."""
        return self.lines_of(self.files)

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Return the same columns as ``lines``, opening only the given ``files``."""
        return self.reader(files.where("read_error IS NULL"))

    def where(self, condition: Column) -> "Deliveries":
        """Filter to the files that satisfy ``condition``."""
        return replace(self, files=self.files.where(condition))

    def named(self, patterns: tuple[str, ...]) -> "Deliveries":
        """Filter to the files whose name matches any wildcard pattern, ignoring case."""
        return self.where(name_matches("file_name", patterns))

    def failing(self, file_id: int, error: str) -> "Deliveries":
        """Return a copy with ``read_error`` set for the given file."""
        read_error = F.when(F.col("file_id") == file_id, error).otherwise(
            F.col("read_error")
        )
        return replace(self, files=self.files.withColumn("read_error", read_error))

    def with_record_budget(self, size: int) -> "Deliveries":
        """Return a copy with ``record_budget`` set to ``size`` for every file."""
        return replace(
            self, files=self.files.withColumn("record_budget", F.lit(size).cast("long"))
        )


def select_head_candidates(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Select a bounded set of lines to determine each file's head and encoding. Add ``is_utf8``.

    Whether a line is blank depends on the encoding, which in turn depends on every line. Keeping
    the first few lines of each category (valid UTF-8 or not, blank or not in either encoding)
    resolves both in one pass. Spark applies the per-group limit before the shuffle, so each task's
    shuffle output stays bounded even for large files.
    """
    line = F.col("line_bytes")
    may_be_blank = ~line.between(b"!", b"~")
    flags = {
        "is_utf8": is_utf8(line),
        "blank_in_utf8": may_be_blank & is_utf8(line) & is_blank(line.cast("string")),
        "blank_in_cp1252": may_be_blank
        & matches(F.decode(line, LATIN_1), r"[\t-\r \xA0]*+"),
    }
    window = Window.partitionBy("file_id", *flags, *extra_keys).orderBy("line_no")
    ranked_lines = lines.withColumns(flags).withColumn(
        "place", F.row_number().over(window)
    )
    return ranked_lines.where(F.col("place") <= HEAD_LINES).select(
        *lines.columns, "is_utf8"
    )


def _with_file_properties(
    files: DataFrame, lines: DataFrame, read_error: Column
) -> DataFrame:
    stats = lines.groupBy("file_id").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        read_error.alias("read_error"),
    )
    no_limit = F.lit(None).cast("bigint")
    return join_unique(files, stats, ["file_id"], "left").withColumn(
        "record_budget", no_limit
    )
