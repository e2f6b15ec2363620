"""Helpers for file names, extensions and the ``__N`` suffixes that resolve name collisions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.text import extract, matches

ALL_FILES = ("*",)
CSV_FILES = ("*.csv",)
DELIMITED_FILES = ("*.csv", "*.tsv", "*.txt")

_WILDCARDS = {"*": ".*", "?": "."}
_STEM_AND_EXTENSION = r"(.*?)((?:\.[^.]*)?)"
_NUMBERED_NAME_PATTERN = r"(.*)__([1-9][0-9]{0,17})(\.[^.]*)"


def name_matches(name: ColumnOrName, patterns: tuple[str, ...]) -> Column:
    """Return whether ``name`` matches any glob pattern (``*`` and ``?`` only), ignoring case."""
    regexes = (
        "".join(_WILDCARDS.get(char) or re.escape(char) for char in pattern.lower())
        for pattern in patterns
    )
    return matches(F.lower(name), "|".join(regexes))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)


def add_number_suffix(name: Column, number: Column) -> Column:
    """Insert ``__<number>`` before the file extension; 0 leaves ``name`` unchanged."""
    stem, extension = (extract(name, _STEM_AND_EXTENSION, group) for group in (1, 2))
    return F.when(number == 0, name).otherwise(
        F.format_string("%s__%d%s", stem, number, extension)
    )


def extract_number_suffix(name: ColumnOrName) -> Column:
    """Extract N from a ``stem__N.ext`` name (see ``add_number_suffix``); null for other names."""
    return extract(name, _NUMBERED_NAME_PATTERN, 2).cast("bigint")


def strip_number_suffix(name: ColumnOrName) -> Column:
    """Remove ``__N`` from a ``stem__N.ext`` name (see ``add_number_suffix``); null for other names."""
    return F.concat(
        extract(name, _NUMBERED_NAME_PATTERN, 1),
        extract(name, _NUMBERED_NAME_PATTERN, 3),
    )
