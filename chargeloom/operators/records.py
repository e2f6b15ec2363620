"""Parse the physical lines of many files, each of any size, into numbered records.

Lines are grouped into blocks of bounded size, and each block is parsed independently. Whether a
line feed ends a record depends on every preceding quote, so multi-block files need a
preprocessing pass:

1. Summarize each block for both initial quote states: outside quotes and inside quotes.
2. Run a window over these small summaries to resolve each block's actual initial state and the
   number of preceding records.
3. Reassign a block's leading continuation lines (its "lead") to the block where the record began.

An unbalanced quote can make one cell span most of a file. The summaries reveal such a cell before
it is materialized, so a job can omit the middle of the cell or set the file aside.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chargeloom.columns import quoted
from chargeloom.functions.block_readers import summarize_block, split_records
from chargeloom.functions.evaluation import with_fields_once
from chargeloom.scaling.checkpoints import (
    Measured,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, spread

BLOCK_LINES_SETTING = "spark.chargeloom.linesPerBlock"
DEFAULT_BLOCK_LINES = 2048

_BLOCK_KEY = ["file_id", "block_no"]
_FORMAT = ["encoding", "has_bom", "delimiter", "first_line_no", "record_budget"]

# Placeholder for a block omitted from the middle of a quoted cell.
_OMITTED_BLOCK_MARKER = "[omitted-block]"


class OversizedRecordsError(Exception):
    """Raised when files contain a record that exceeds their ``record_budget``."""

    def __init__(self, file_ids: list[int]) -> None:
        super().__init__(f"These files have very large records: {file_ids}")
        self.file_ids = file_ids


@dataclass(frozen=True)
class Blocks:
    """Lines grouped into blocks that are aligned to record boundaries.

    Attributes:
        lines: The lines, each with its ``block_no``.
        starts: The record offset (``records_before``) for each ``file_id`` and ``block_no``.
    """

    lines: DataFrame
    starts: DataFrame


@dataclass(frozen=True)
class Outline:
    """Record boundary metadata for a set of files.

    Attributes:
        lines: The lines, each with a ``block_no`` derived from its line number.
        short_starts: ``Blocks.starts`` for single-block files.
        long_blocks: The output of ``_count_records`` for multi-block files, if there are any.
    """

    lines: DataFrame
    short_starts: DataFrame
    long_blocks: Measured | None

    def blocks(self, max_records: int | None = None, abridged: bool = False) -> Blocks:
        """Return aligned blocks covering all records, or at least ``max_records`` per file.

        If ``abridged``, each filler block inside a quoted cell is replaced by a placeholder line.
        """
        if self.long_blocks is None:
            return Blocks(self.lines, self.short_starts)
        offsets = leads = self.long_blocks.frame
        if max_records is not None:
            offsets = offsets.where(F.col("records_before") < max_records)
            leads = leads.where(F.col("lead_record_no") <= max_records)
        offsets = self.short_starts.unionByName(
            offsets.select(*self.short_starts.columns)
        )
        if not self.long_blocks.metrics["leads"]:
            return Blocks(self.lines, offsets)

        leads = leads.dropna(subset="lead_end").withColumn(
            "omit", F.col("is_filler") & abridged
        )
        if self.long_blocks.metrics["budgeted_bytes"]:
            _check_record_sizes(leads.where("NOT omit"))
        mapping = leads.select(*_BLOCK_KEY, "lead_end", "opened_in", "omit")
        joined = self.lines.join(
            self.long_blocks.narrowed(mapping).hinted, _BLOCK_KEY, "left"
        )
        is_omitted = F.col("omit").eqNullSafe(True)
        aligned = joined.where(
            ~is_omitted | (F.col("line_no") == F.col("lead_end"))
        ).withColumns(
            {
                "block_no": F.expr("IF(line_no <= lead_end, opened_in, block_no)"),
                "line_bytes": F.when(
                    is_omitted, _OMITTED_BLOCK_MARKER.encode()
                ).otherwise(F.col("line_bytes")),
            }
        )
        return Blocks(aligned, offsets)

    def compute(self, transform: Callable[[Blocks], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the blocks, materializing long cells only if the output has any.

        The output must not depend on such a cell's text other than by including it.
        """
        if self.long_blocks is not None and self.long_blocks.metrics["fillers"]:
            df = transform(self.blocks(abridged=True))
            row_text = F.concat_ws(
                "", *(F.col(quoted(name)).cast("string") for name in df.columns)
            )
            result, metrics = checkpoint_with_metrics(
                df, gaps=F.count_if(row_text.contains(_OMITTED_BLOCK_MARKER))
            )
            if not metrics["gaps"]:
                return result
        return transform(self.blocks())


def parse_records(
    lines: DataFrame, files: DataFrame, count: int | None = None
) -> DataFrame:
    """Return ``file_id``, ``record_no``, ``line_count`` and ``cells`` for each non-blank record.

    If ``count`` is given, return only the first ``count`` records of each file.
    """
    blocks = outline_files(lines, files).blocks(count)
    records = number_records(blocks, files, split_records("block"))
    if count is not None:
        records = records.where(F.col("record_no") <= count)
    return records.select("file_id", "record_no", "record.*")


def align_blocks(lines: DataFrame, files: DataFrame) -> Blocks:
    """Group the lines of ``files`` (rows from ``read_heads``) into record-aligned ``Blocks``."""
    return outline_files(lines, files).blocks()


def outline_files(lines: DataFrame, files: DataFrame) -> Outline:
    """Build the ``Outline`` for ``files`` (rows from ``read_heads``)."""
    block_lines = with_block_no(lines)
    first_block = _block_number("first_line_no", files)
    is_multi_block = first_block != _block_number("last_line_no", files)
    offsets = files.where(~is_multi_block).select(
        "file_id",
        first_block.alias("block_no"),
        F.lit(0).cast("bigint").alias("records_before"),
    )
    long_files = checkpoint_and_measure(
        files.where(is_multi_block).select("file_id", *_FORMAT, "last_line_no")
    )
    if not long_files.rows:
        return Outline(block_lines, offsets, None)
    long_blocks = checkpoint_and_measure(
        _count_records(_resolve_quotes(_outline_blocks(block_lines, long_files))),
        leads=F.count("lead_end"),
        fillers=F.count_if("is_filler"),
        budgeted_bytes=F.sum(
            F.when(F.isnotnull("record_budget"), F.col("swallowed_bytes"))
        ),
    )
    return Outline(block_lines, offsets, long_blocks)


def line_counts_by_file(files: DataFrame) -> DataFrame:
    """Estimate each file's line ``count`` from its line number range, to identify large files."""
    return files.selectExpr(
        "file_id", "double(last_line_no) - first_line_no AS count"
    ).dropna()


def number_records(blocks: Blocks, files: DataFrame, parse_expr: Column) -> DataFrame:
    """Return one row per ``record`` that ``parse_expr`` extracts from the ``block`` column.

    Each row includes its ``record_no`` and the columns of ``files``, avoiding a downstream join.
    """
    # Replicate file metadata to each block first, so the text is shuffled only once.
    block_metadata = blocks.starts.join(files.hint("merge"), "file_id")
    return (
        pack_blocks(blocks.lines)
        .join(block_metadata.hint("shuffle_hash"), _BLOCK_KEY)
        .withColumn("block", _block_struct())
        .select("*", F.posexplode(parse_expr).alias("place", "record"))
        .selectExpr("*", "records_before + place + 1 AS record_no")
        .drop("block_no", "lines", "block", "records_before", "place")
    )


def with_block_no(lines: DataFrame) -> DataFrame:
    """Add ``block_no``, assigning consecutive lines to blocks of bounded size."""
    return lines.withColumn("block_no", _block_number("line_no", lines))


def pack_blocks(lines: DataFrame, *carried: str, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per ``file_id`` and ``block_no``, with sorted lines in ``lines``."""
    blocks = spread(lines, *_BLOCK_KEY).groupBy(*_BLOCK_KEY, *carried)
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return blocks.agg(ordered_lines().alias("lines"), *extra_aggs)


def ordered_lines() -> Column:
    """Collect a bounded group of lines into a sorted array of (``line_no``, ``raw``) structs."""
    line = F.struct("line_no", F.col("line_bytes").cast("string").alias("raw"))
    return F.sort_array(F.collect_list(line))


def concat_lines(lines: str) -> Column:
    """Concatenate the bytes of an ``ordered_lines`` array, separated by line feeds."""
    return F.concat_ws("\n", f"{lines}.raw").cast("binary")


def _block_number(line_no: str, rows: DataFrame) -> Column:
    lines_per_block = int(
        rows.sparkSession.conf.get(BLOCK_LINES_SETTING, str(DEFAULT_BLOCK_LINES))
    )
    return F.call_function("div", F.col(line_no), F.lit(lines_per_block))


def _block_struct() -> Column:
    is_first_block = F.col("lines")[0]["line_no"] == F.col("first_line_no")
    has_bom = F.col("has_bom") & is_first_block
    return F.struct(
        concat_lines("lines").alias("data"),
        "encoding",
        has_bom.alias("has_bom"),
        "delimiter",
    )


def _outline_blocks(lines: DataFrame, files: Measured) -> DataFrame:
    """Return ``summarize_block`` fields and ``lead_end`` (last continuation line) per block."""
    line = F.col("line_bytes")
    # A line that starts with text and has no quotes has the same summary as a single letter.
    starts_with_text = line.between(b"A", b"z") | line.between(b"0", b":")
    has_quote = F.contains(line, F.lit(b'"'))
    compacted = lines.withColumns(
        {
            "size": F.length(line),
            "line_bytes": F.when(starts_with_text & ~has_quote, F.lit(b"x")).otherwise(
                line
            ),
        }
    )
    blocks = pack_blocks(
        join_lookup(
            compacted, files, ["file_id"], tallies=line_counts_by_file(files.frame)
        ),
        *_FORMAT,
        size=F.sum("size"),
        # A cell containing such a block cannot be blank or equal any keyword that a rule checks.
        is_plain=~F.bool_or(has_quote) & (F.count_if(starts_with_text) > 1),
    )
    lead_end = F.element_at("lines", F.col("inside.lead_lines"))["line_no"]
    summaries = with_fields_once(blocks, summarize_block(_block_struct()))
    return summaries.withColumn("lead_end", lead_end).drop("lines")


def _check_record_sizes(leads: DataFrame) -> None:
    oversized = (
        leads.groupBy("file_id", "opened_in", "record_budget")
        .agg(F.sum("swallowed_bytes").alias("size"))
        .where("size > record_budget")
    )
    if file_ids := [
        row.file_id for row in oversized.select("file_id").distinct().collect()
    ]:
        raise OversizedRecordsError(sorted(file_ids))


def _resolve_quotes(summaries: DataFrame) -> DataFrame:
    """Add each block's initial quote state (``starts_inside``) and the matching summary fields.

    A block either resets the quote state to a fixed value, preserves it or toggles it. A block's
    initial state is therefore that of the last reset, inverted once for each toggle since.
    """
    preceding = _cumulative_block_window(-1)
    from_outside = F.col("outside.ends_inside")
    from_inside = F.col("inside.ends_inside")
    parity = F.col("flipped")
    reset = F.last(
        F.when(from_outside == from_inside, from_outside != parity), ignorenulls=True
    )
    toggle_count = F.count_if(from_outside > from_inside).over(preceding)
    return (
        summaries.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "starts_inside", F.coalesce(reset.over(preceding), F.lit(False)) != parity
        )
        .withColumn("outline", F.expr("IF(starts_inside, inside, outside)"))
        .select("*", "outline.*")
    )


def _count_records(blocks: DataFrame) -> DataFrame:
    """Compute ``records_before`` per block, plus ``lead_end`` and ``opened_in`` for any lead.

    A record spanning blocks is counted in the block where it ends, if any fragment has text. Blocks
    entirely inside a record get ``swallowed_bytes``, and ``is_filler`` if ``is_plain`` is also set.
    """
    preceding = _cumulative_block_window(-1)
    running = _cumulative_block_window(Window.currentRow)

    def last_block_where(flag_col: str) -> Column:
        return F.max(F.when(F.col(flag_col), F.col("block_no")))

    opened_in = last_block_where("opens_record").over(preceding)
    has_text = (last_block_where("tail_has_text").over(preceding) == opened_in) | (
        last_block_where("lead_has_text").over(running) > opened_in
    )
    ends_here = F.col("starts_inside") & (F.col("opens_record") | ~F.col("ends_inside"))
    complete_records = F.coalesce(F.sum("whole_records").over(preceding), F.lit(0))
    records_before = complete_records + F.count_if("ends_record").over(running)
    return blocks.withColumns(
        {"opened_in": opened_in, "ends_record": ends_here & has_text}
    ).select(
        *_BLOCK_KEY,
        records_before.alias("records_before"),
        "opened_in",
        F.when(F.col("starts_inside"), F.col("lead_end")).alias("lead_end"),
        (records_before + F.when(F.col("ends_record"), 0).otherwise(1)).alias(
            "lead_record_no"
        ),
        F.when(F.col("starts_inside") & ~ends_here, F.col("size")).alias(
            "swallowed_bytes"
        ),
        (F.col("starts_inside") & F.col("is_plain")).alias("is_filler"),
        "record_budget",
    )


def _cumulative_block_window(frame_end: int) -> WindowSpec:
    window = Window.partitionBy("file_id").orderBy("block_no")
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
