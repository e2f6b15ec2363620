"""Normalize payer names and match known payers in text."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeloom.functions.evaluation import ColumnOrName
from chargeloom.functions.text import SPACE, WHITE_SPACE

# Generic words that do not help distinguish payers.
STOP_WORDS = (
    "inc",
    "llc",
    "corp",
    "co",
    "company",
    "insurance",
    "ins",
    "health",
    "healthcare",
    "plan",
    "plans",
    "the",
    "of",
    "services",
)

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def normalize_name(name: ColumnOrName) -> Column:
    """Reduce ``name`` to its sorted, distinct lowercase tokens without stop words; '' for null."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.concat_ws(
        " ", F.sort_array(F.array_except(tokens, F.lit(list(STOP_WORDS))))
    )


def title_case(name: ColumnOrName) -> Column:
    """Capitalize the first letter of each run of cased letters in a lowercase ``name``."""
    runs = F.regexp_extract_all(
        name, F.lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0
    )
    return F.concat_ws("", F.transform(runs, F.initcap))


def extract_payer_prefix(text: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Return the longest case-insensitive prefix match in ``text``, falling back to its first word.

    The result preserves the case of ``text`` and does not have to end at a word boundary.
    """
    pattern = rf"\A(?:{_longest_first_pattern(prefix.lower() for prefix in prefixes)})"
    length = F.length(F.regexp_extract(F.lower(text), pattern, 0))
    # Only the dotted capital I (U+0130) expands to two characters when lowercased, so count it twice.
    dotted_i, doubled_i = F.lit("İ"), F.lit("İİ")
    matched_prefix = F.replace(
        F.left(F.replace(text, dotted_i, doubled_i), length), doubled_i, dotted_i
    )
    return F.when(length > 0, matched_prefix).otherwise(F.substring_index(text, " ", 1))


def squeeze(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and remove all whitespace."""
    return F.regexp_replace(F.lower(text), f"{SPACE}+", "")


def find_longest_match(normalized_text: Column, names: Iterable[str]) -> Column:
    """Return the longest of ``names`` found in the text, breaking ties lexicographically.

    The text must already be normalized with ``squeeze``. Names are matched and returned in that form.
    """
    whitespace_table = str.maketrans("", "", WHITE_SPACE)
    pattern = _longest_first_pattern(
        name.lower().translate(whitespace_table) for name in names
    )
    matches = F.regexp_extract_all(normalized_text, F.lit(f"(?=({pattern}))"), 1)
    ranked = F.transform(
        matches, lambda term: F.struct(-F.length(term), term.alias("term"))
    )
    return F.array_min(ranked)["term"]


def _longest_first_pattern(terms: Iterable[str]) -> str:
    """Build a regex alternation of non-empty terms, longest first; it never matches if none exist."""
    sorted_terms = sorted(set(terms) - {""}, key=lambda term: (-len(term), term))
    return "|".join(map(re.escape, sorted_terms)) or "(?!)"
