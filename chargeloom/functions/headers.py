"""Normalize column names and map them to charge fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.columns import CHARGE_COLUMNS, PAYER_MEASURES
from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.text import (
    SPACE,
    collapse_spaces,
    extract,
    matches,
    trim,
    strip_byte_order_marks,
)

# The last segment of a header such as standard_charge|PAYER|PLAN|negotiated_dollar.
RATE_FIELDS = (
    "negotiated_dollar",
    "negotiated_percentage",
    "negotiated_algorithm",
    "methodology",
)

# Points added to a record's header score for each indicator that a cell matches.
POINTS_PER_INDICATOR = 2

# Patterns for column names as they appear in hospital source files.
_PIPES = rf"{SPACE}*+\|[|{SPACE}]*+"
_CODE = "code[|_]([0-9]+)"
_CODE_TYPE = "code[|_]([0-9]+)[|_]type"
_PAYER_RATE = rf"standard_charge{SPACE}*\|(.*)\|{SPACE}*({'|'.join(RATE_FIELDS)})"
_PAYER_ESTIMATE = rf"estimated_amount{SPACE}*\|(.*\|.*)"

# Patterns for column names normalized by ``tidy_name``.
_CHARGE_COLUMN = f"({'|'.join(CHARGE_COLUMNS)})"
_NUMBERED_CODE = r"(?i)code(?: : |\|)[0-9]+"
_NUMBERED_CODE_TYPE = r"(?i)code(?: : |\|)[0-9]+(?: : |\|)type|code_type : [0-9]+"
_PAYER_MEASURE = rf"(?i)({'|'.join(PAYER_MEASURES)}) : (.+)"
_HEADER_INDICATORS = (
    rf"(?!payer_name|plan_name){_CHARGE_COLUMN}(?: : .*)?",
    r"code(?:_type)?(?: : |\| ?)[0-9]+(?:\|type)?",
)


def plain_header(raw: ColumnOrName) -> Column:
    """Strip BOMs from a header cell, then trim and lowercase it for ``standard_name``."""
    return F.lower(trim(strip_byte_order_marks(raw)))


def standard_name(plain: Column) -> Column:
    """Return the standard column name for a ``plain_header`` result, or null for a notes column."""

    def extract_payer_text(pattern: str) -> Column:
        payer_text = F.regexp_replace(extract(plain, pattern), _PIPES, " ")
        return extract(trim(payer_text), "(.+)")

    rate_field = extract(plain, _PAYER_RATE, 2)
    # A rule that does not match yields null, so coalesce falls through to the next one.
    name = F.coalesce(
        F.concat(F.lit("code: "), extract(plain, _CODE)),
        F.concat(F.lit("code_type: "), extract(plain, _CODE_TYPE)),
        F.concat(
            F.lit("standard_charge_"),
            rate_field,
            F.lit(" : "),
            extract_payer_text(_PAYER_RATE),
        ),
        F.concat(F.lit("estimated_amount: "), extract_payer_text(_PAYER_ESTIMATE)),
        F.translate(plain, "|", "_"),
    )
    return F.when(~plain.contains("notes"), name)


def tidy_name(name: ColumnOrName) -> Column:
    """Normalize a column name: strip BOMs, trim, pad colons as ' : ' and collapse whitespace."""
    trimmed = trim(strip_byte_order_marks(name))
    return collapse_spaces(F.replace(trimmed, F.lit(":"), F.lit(" : ")))


def charge_field(tidy: ColumnOrName) -> Column:
    """Return the charge column that a ``tidy_name`` result maps to, or null if it is unmapped."""
    return F.coalesce(
        F.lower(extract(tidy, _PAYER_MEASURE)),
        extract(tidy, _CHARGE_COLUMN),
        F.when(matches(tidy, _NUMBERED_CODE), "code"),
        F.when(matches(tidy, _NUMBERED_CODE_TYPE), "code_type"),
    )


def group_key(tidy: ColumnOrName) -> Column:
    """Extract the payer text or code number from a name with a ``charge_field``; null if absent."""
    return F.coalesce(
        extract(tidy, _PAYER_MEASURE, 2), extract(tidy, "[^0-9]*+([0-9]++).*")
    )


def is_charge_header(cells: Column) -> Column:
    """Whether a record, once standardized, would feed a code type and a standard charge."""
    fields = cells
    for step in (plain_header, standard_name, tidy_name, charge_field):
        fields = F.transform(fields, step)
    prefixes = F.transform(fields, lambda field: F.substring_index(field, "_", 2))
    has_required_fields = (
        F.size(F.array_intersect(prefixes, F.lit(["code_type", "standard_charge"])))
        == 2
    )
    # A cheap substring check rules out nearly all data records.
    return F.when(
        plain_header(F.concat_ws("", cells)).contains("standard_charge"),
        has_required_fields,
    )


def header_score(cells: Column) -> Column:
    """Score how closely a record resembles a charge header; return -1 for a null record."""

    def add_points(score: Column, name: Column) -> Column:
        match_count = sum(
            matches(name, pattern).cast("int") for pattern in _HEADER_INDICATORS
        )
        return score + match_count * POINTS_PER_INDICATOR

    names = F.transform(cells, lambda cell: F.lower(tidy_name(cell)))
    return F.coalesce(F.aggregate(names, F.lit(0), add_points), F.lit(-1))
