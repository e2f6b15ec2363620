"""Regex, trimming and missing-value helpers that use the Unicode definition of whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITE_SPACE = "".join(
    map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)))
) + "".join(map(chr, (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
SPACE = r"\p{IsWhite_Space}"

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Strings that spreadsheets and DataFrame libraries use to represent null.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Values treated as missing in the charges table, after trimming and lowercasing.
MISSING_VALUE_TOKENS = ("", "nan", "none")


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether ``text`` fully matches ``pattern``."""
    return F.rlike(text, _anchor_pattern(pattern))


def extract(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Return a capture group if ``text`` fully matches ``pattern``, otherwise null."""
    return F.get(F.regexp_extract_all(text, _anchor_pattern(pattern), group), 0)


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.trim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(WHITE_SPACE)) == ""


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"{SPACE}+", " ")


def strip_byte_order_marks(text: ColumnOrName) -> Column:
    """Remove all byte order marks (U+FEFF)."""
    return F.replace(text, F.lit(BYTE_ORDER_MARK))


def strip_number_formatting(text: ColumnOrName) -> Column:
    """Remove thousands separators and percent signs."""
    return F.replace(F.replace(text, F.lit(",")), F.lit("%"))


def clean(text: ColumnOrName) -> Column:
    """Trim ``text``, returning null if it then matches ``MISSING_VALUE_TOKENS``, ignoring case."""
    trimmed = trim(text)
    return F.when(~F.lower(trimmed).isin(*MISSING_VALUE_TOKENS), trimmed)


def has_value(text: Column) -> Column:
    """Return whether ``clean(text)`` is non-null; a first-character fast path covers most values."""
    cannot_be_missing = (
        text.between("!", "M") | text.between("O", "m") | text.between("o", "~")
    )
    return F.isnotnull(text) & (cannot_be_missing | F.isnotnull(clean(text)))


def _anchor_pattern(pattern: str) -> Column:
    return F.lit(rf"(?s)\A(?:{pattern})\z")
