"""Column functions that parse blocks of lines from a delimited file.

A block is a struct containing ``data`` (undecoded lines joined by line feeds) and the
``encoding``, ``has_bom`` and ``delimiter`` needed to parse it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from chargeloom.functions import delimited
from chargeloom.functions.delimited import CELL_END, RECORD_END, has_text, line_count
from chargeloom.functions.evaluation import ColumnOrName, apply_per_batch, apply_per_row
from chargeloom.functions.text import MISSING_VALUE_TOKENS, NULL_MARKERS, WHITE_SPACE

_CELLS_TYPE = pa.list_(pa.string())
_RECORDS_TYPE = pa.list_(pa.struct({"line_count": pa.int64(), "cells": _CELLS_TYPE}))
_ROWS_TYPE = pa.list_(
    pa.struct(
        {"found_width": pa.int64(), "has_values": pa.bool_(), "cells": _CELLS_TYPE}
    )
)
_FILE_HEAD_TYPE = pa.struct(
    {
        "delimiter": pa.string(),
        "agreeing_lines": pa.int32(),
        "usual_count": pa.int32(),
        "records": _RECORDS_TYPE,
        "cut_short": pa.bool_(),
    }
)
_BLOCK_SUMMARY_TYPE = pa.struct(
    {
        "lead_lines": pa.int32(),
        "lead_has_text": pa.bool_(),
        "whole_records": pa.int32(),
        "opens_record": pa.bool_(),
        "tail_has_text": pa.bool_(),
        "ends_inside": pa.bool_(),
    }
)
_QUOTE_STATE_SUMMARIES_TYPE = pa.struct(
    {"outside": _BLOCK_SUMMARY_TYPE, "inside": _BLOCK_SUMMARY_TYPE}
)


def read_file_head(block: Column, consecutive_lines: int, max_records: int) -> Column:
    """Return the delimiter, its detection statistics and the first ``records`` of a file.

    ``block`` must start the file, but only its first ``consecutive_lines`` lines need to be
    contiguous. ``cut_short`` is true if those lines contain fewer than ``max_records`` records and
    the file may have more.
    """

    def parse_head(head_block: dict) -> tuple:
        lines = _block_to_utf8(head_block).split(b"\n")
        delimiter, agreeing_lines, usual_count = delimited.detect_delimiter(lines)
        marked, ends_in_quotes = delimited.mark_boundaries(
            b"\n".join(lines[:consecutive_lines]), delimiter
        )
        raw_records = marked.split(RECORD_END)
        may_have_more = len(lines) >= consecutive_lines
        complete = list(
            filter(
                has_text,
                raw_records[:-1] if ends_in_quotes and may_have_more else raw_records,
            )
        )
        records = [
            (line_count(record), record.split(CELL_END))
            for record in complete[:max_records]
        ]
        is_truncated = may_have_more and len(records) < max_records
        return delimiter, agreeing_lines, usual_count, records, is_truncated

    return apply_per_row(parse_head, _FILE_HEAD_TYPE, block)


def summarize_block(block: ColumnOrName) -> Column:
    """Summarize a block for both initial quote states: ``outside`` and ``inside`` quotes.

    The ``lead_*`` fields describe the continuation of a record from an earlier block, and
    ``tail_has_text`` describes a record that starts in this block but does not end in it.
    ``whole_records`` counts the non-blank records between the two.
    """
    return apply_per_row(_summarize_quote_states, _QUOTE_STATE_SUMMARIES_TYPE, block)


def split_records(block: ColumnOrName) -> Column:
    """Split a block into non-blank records, each with its ``line_count`` and raw ``cells``."""

    def split_batch(blocks: pa.Array) -> pa.Array:
        parsed = _Split.of(list(map(_mark_block, blocks.to_pylist())))
        line_counts = pc.add(
            pc.count_substring(parsed.records.values, b"\n").cast(pa.int64()), 1
        )
        return parsed.non_blank([line_counts, parsed.cells], _RECORDS_TYPE)

    return apply_per_batch(split_batch, _RECORDS_TYPE, block)


def split_rows(block: ColumnOrName, width: ColumnOrName, cleaned: bool) -> Column:
    """Split a block into non-blank rows of exactly ``width`` cells.

    ``found_width`` is the original cell count. Blank cells and null markers become null, and
    ``has_values`` is true if any other cell remains. If ``cleaned`` is set, cells are also trimmed
    and those matching ``MISSING_VALUE_TOKENS`` become null.
    """

    def split_batch(blocks: pa.Array, widths: pa.Array) -> pa.Array:
        marked_blocks = list(map(_mark_block, blocks.to_pylist()))
        parsed = adjusted = _Split.of(marked_blocks)
        actual_widths = np.diff(parsed.cells.offsets).astype(np.int64)
        expected_widths = np.repeat(widths, np.diff(parsed.records.offsets))
        if np.any(actual_widths > expected_widths):
            delimiters = map(str.encode, blocks.field("delimiter").to_pylist())
            joined = map(
                delimited.join_surplus, marked_blocks, widths.to_pylist(), delimiters
            )
            adjusted = _Split.of(list(joined))
        has_values, values = adjusted.values(cleaned)
        return parsed.non_blank(
            [actual_widths, has_values, _pad_rows(values, expected_widths)], _ROWS_TYPE
        )

    return apply_per_batch(split_batch, _ROWS_TYPE, block, width)


@dataclass(frozen=True)
class _Split:
    """Parsed blocks: ``records`` per block, ``cells`` per record and flattened ``trimmed`` cells."""

    records: pa.ListArray
    cells: pa.ListArray
    trimmed: pa.Array

    @classmethod
    def of(cls, marked_blocks: list[bytes]) -> "_Split":
        records = pc.split_pattern(pa.array(marked_blocks, pa.binary()), RECORD_END)
        cells = pc.split_pattern(records.values, CELL_END).view(_CELLS_TYPE)
        return cls(records, cells, pc.utf8_trim(cells.values, WHITE_SPACE))

    def non_blank(self, columns: list, list_type: pa.ListType) -> pa.Array:
        """Return one list per block, with a struct of ``columns`` for each non-blank record."""
        is_non_blank = self._in_any_cell(pc.not_equal(self.trimmed, ""))
        records = pa.StructArray.from_arrays(
            columns, fields=list(list_type.value_type)
        ).filter(is_non_blank)
        offsets = np.append(0, np.cumsum(is_non_blank))[self.records.offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), records)

    def values(self, cleaned: bool) -> tuple[np.ndarray, pa.ListArray]:
        """Return each record's ``has_values`` flag and its cells, with missing values as null."""
        cells, trimmed = self.cells.values, self.trimmed
        is_value = pc.and_not(
            pc.not_equal(trimmed, ""), pc.is_in(cells, pa.array(NULL_MARKERS))
        )
        has_values = self._in_any_cell(is_value)
        if cleaned:
            is_missing = pc.is_in(
                pc.ascii_lower(trimmed), pa.array(MISSING_VALUE_TOKENS)
            )
            cells = trimmed
            is_value = pc.and_not(is_value, is_missing)
        values = pc.if_else(is_value, cells, None)
        return has_values, pa.ListArray.from_arrays(self.cells.offsets, values)

    def _in_any_cell(self, cell_mask: pa.Array) -> np.ndarray:
        return np.logical_or.reduceat(
            np.asarray(cell_mask), np.asarray(self.cells.offsets)[:-1]
        )


def _block_to_utf8(block: dict) -> bytes:
    return delimited.to_utf8(block["data"], block["encoding"], block["has_bom"])


def _mark_block(block: dict) -> bytes:
    return delimited.mark_boundaries(
        _block_to_utf8(block), block["delimiter"].encode()
    )[0]


def _pad_rows(rows: pa.ListArray, widths: np.ndarray) -> pa.ListArray:
    """Right-pad each row with nulls to its target width."""
    pad_counts = widths - np.diff(rows.offsets)
    if not pad_counts.any():
        return rows
    indices = np.insert(
        np.arange(len(rows.values)), np.repeat(rows.offsets[1:], pad_counts), -1
    )
    offsets = np.append(0, np.cumsum(widths)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, rows.values.take(pa.array(indices, mask=indices < 0))
    )


def _summarize_quote_states(block: dict) -> tuple[dict, dict]:
    text = _block_to_utf8(block)
    delimiter = block["delimiter"].encode()
    marked, ends_in_quotes = delimited.mark_boundaries(text, delimiter)
    outside_summary = _summarize_marked_text(RECORD_END + marked, ends_in_quotes)
    return outside_summary, _summarize_marked_text(
        *delimited.mark_boundaries(b'"' + text, delimiter)
    )


def _summarize_marked_text(marked: bytes, ends_in_quotes: bool) -> dict:
    """Summarize marked text, treating its first record as continued from an earlier block."""
    lead, separator, records = marked.partition(RECORD_END)
    opens_record = ends_in_quotes and bool(separator)
    tail = b""
    if opens_record:
        records, _, tail = records.rpartition(RECORD_END)
    return {
        "lead_lines": line_count(lead),
        "lead_has_text": has_text(lead),
        "whole_records": delimited.count_records(records),
        "opens_record": opens_record,
        "tail_has_text": has_text(tail),
        "ends_inside": ends_in_quotes,
    }
