"""Split a block of a delimited source file into records.

Spark's CSV reader requires a single encoding, delimiter and schema per scan, and reads a file with
quoted line feeds in one task. To avoid these limits, each task parses its own blocks of lines. The
dialect is lenient, as in spreadsheets: a quote opens a quoted cell only as the cell's first
character, a doubled quote inside it is an escaped quote, text after the closing quote is appended,
and an unclosed quote extends to the end of the input.

*Marked* text has ``CELL_END`` between cells and ``RECORD_END`` between records, so that Arrow can
split it with vectorized operations. Only quoted cells are processed individually.
"""

import codecs
import itertools
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

from chargeloom.functions.text import WHITE_SPACE

UTF_8 = "utf-8"
CP1252 = "cp1252"

# Candidate delimiters in priority order, and the number of lines sampled for detection.
DELIMITERS = (b",", b"\t", b";", b"|")
DELIMITER_SAMPLE_LINES = 5

# Sentinel bytes that never occur in valid UTF-8.
CELL_END = b"\xff"
RECORD_END = b"\xfe"

# The five bytes undefined in Windows-1252 decode to the code points with the same value.
_CP1252_TABLE = "".join(
    bytes([byte]).decode(CP1252, "ignore") or chr(byte) for byte in range(256)
)

# Matches an opening quote at the start of a cell, the quoted text and an optional closing quote.
_QUOTED_CELL = {
    delimiter: re.compile(rb'"(?<![^%s\n]")((?:[^"]++|"")*+)("?)' % delimiter)
    for delimiter in DELIMITERS
}
_BLANK = re.compile(rb"(?:%s)*+" % b"|".join([CELL_END, *map(str.encode, WHITE_SPACE)]))
_BLANK_RECORD = re.compile(rb"%s%s(?=%s)" % (RECORD_END, _BLANK.pattern, RECORD_END))


def to_utf8(data: bytes, encoding: str, has_bom: bool) -> bytes:
    """Transcode lines to UTF-8, removing the BOM and one trailing carriage return per line."""
    text = data[len(codecs.BOM_UTF8) :] if has_bom else data
    if encoding == CP1252:
        text = codecs.charmap_decode(text, "strict", _CP1252_TABLE)[0].encode()
    return text.replace(b"\r\n", b"\n").removesuffix(b"\r")


def has_text(record: bytes) -> bool:
    """Return whether a record or line contains anything besides whitespace and cell markers."""
    return not _BLANK.fullmatch(record)


def line_count(record: bytes) -> int:
    """Return the number of lines that a record spans."""
    return record.count(b"\n") + 1


def detect_delimiter(lines: Iterable[bytes]) -> tuple[bytes, int, int]:
    """Detect the delimiter whose count outside quotes is the same on the most sampled lines.

    Samples the first non-blank lines. Returns the delimiter, the number of lines with that count,
    and the count itself.
    """
    sample = itertools.islice(filter(has_text, lines), DELIMITER_SAMPLE_LINES)
    unquoted = [b"".join(line.split(b'"')[::2]) for line in sample]
    candidates = (
        (delimiter, agreeing_lines, count)
        for delimiter in DELIMITERS
        for count, agreeing_lines in Counter(
            line.count(delimiter) for line in unquoted
        ).items()
        if count
    )
    return max(
        candidates, key=lambda candidate: candidate[1:], default=(DELIMITERS[0], 0, 0)
    )


def mark_boundaries(text: bytes, delimiter: bytes) -> tuple[bytes, bool]:
    """Return the marked text, including blank records, and whether it ends inside quotes."""
    parts = _QUOTED_CELL[delimiter].split(text)
    unquoted_parts = parts[::3]
    quoted_parts = parts[1::3]
    closing_quotes = parts[2::3]
    translation_table = bytes.maketrans(delimiter + b"\n", CELL_END + RECORD_END)
    marked = b"".join(
        unquoted.translate(translation_table) + quoted.replace(b'""', b'"')
        for unquoted, quoted in itertools.zip_longest(
            unquoted_parts, quoted_parts, fillvalue=b""
        )
    )
    return marked, not all(closing_quotes)


def count_records(marked: bytes) -> int:
    """Count the non-blank records in marked text."""
    blank_records = _BLANK_RECORD.findall(RECORD_END + marked + RECORD_END)
    return marked.count(RECORD_END) + 1 - len(blank_records)


def join_surplus(marked: bytes, width: int, delimiter: bytes) -> bytes:
    """Merge cells beyond ``width`` into the last column to avoid data loss or shifted columns."""
    data = np.frombuffer(marked, np.uint8).copy()
    marker_offsets = np.flatnonzero(data >= ord(RECORD_END))
    indices = np.arange(len(marker_offsets))
    is_record_end = data[marker_offsets] == ord(RECORD_END)
    cells_before = indices - np.maximum.accumulate(np.where(is_record_end, indices, -1))
    data[marker_offsets[cells_before >= width]] = ord(delimiter)
    return data.tobytes()
