"""Fuzzy matching of normalized payer names to standard payers by token-set similarity.

The score is based on the longest common subsequence (LCS), which has no Spark built-in. Callers
apply it to distinct names only.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from chargeloom.functions.evaluation import ColumnOrName, apply_per_distinct_value

_LETTER_SLOTS = 128
_BITS_PER_LETTER = 4
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {"entry_no": pa.int64(), "display_name": pa.string(), "score": pa.float64()}
    )
)


class StandardPayer(NamedTuple):
    """An entry in the standard payer list. Ties are broken by the lowest ``entry_no``."""

    entry_no: int
    form: str
    display_name: str


class _TokenizedName(NamedTuple):
    """A normalized name, its tokens and a character bitmask with separate bits for repeats."""

    text: str
    words: set[str]
    letters: int


def rank_candidates(
    name: ColumnOrName, payers: Sequence[StandardPayer], min_score: float
) -> Column:
    """Return the ``payers`` scoring at least ``min_score`` against a normalized name, best first.

    Both names are reordered with their shared tokens first. The score (0 to 100) is the highest
    similarity ratio between the two names, or between either name and the shared tokens alone.
    """
    tokenized_payers = [(payer, _tokenize_name(payer.form)) for payer in sorted(payers)]

    def rank(text: str) -> list[tuple[int, str, float]]:
        query = _tokenize_name(text)
        candidates = [
            (payer.entry_no, payer.display_name, score)
            for payer, reference in tokenized_payers
            if (score := _similarity_score(query, reference, min_score)) >= min_score
        ]
        return sorted(candidates, key=lambda candidate: -candidate[2])

    return apply_per_distinct_value(rank, _CANDIDATES_TYPE, name)


def _tokenize_name(text: str) -> _TokenizedName:
    char_mask = 0
    for char, count in Counter(text).items():
        count_bits = (1 << min(count, _BITS_PER_LETTER)) - 1
        char_mask |= count_bits << (ord(char) % _LETTER_SLOTS * _BITS_PER_LETTER)
    return _TokenizedName(text, set(text.split()), char_mask)


def _similarity_score(
    left: _TokenizedName, right: _TokenizedName, min_score: float
) -> float:
    """Compute the token-set similarity of two names; scores below ``min_score`` may be inexact."""
    total_length = len(left.text) + len(right.text)
    shared_tokens = left.words & right.words
    # Upper bound for pruning: the LCS cannot contain a character that occurs in only one name.
    may_match = (
        100 * (total_length - (left.letters ^ right.letters).bit_count())
        >= min_score * total_length
    )
    if not (shared_tokens or may_match) or not (left.text and right.text):
        return 0.0

    shared_length = len(" ".join(shared_tokens))
    min_length = min(len(left.text), len(right.text))
    shared_score = 200 * shared_length / (shared_length + min_length)
    if shared_length == min_length or not may_match:
        return shared_score
    prefix_length = shared_length + len(" ") if shared_tokens else 0
    remainder_lcs = _lcs_length(
        _remove_words(shared_tokens, left), _remove_words(shared_tokens, right)
    )
    return max(shared_score, 200 * (prefix_length + remainder_lcs) / total_length)


def _remove_words(words: set[str], name: _TokenizedName) -> str:
    return " ".join(sorted(name.words - words))


def _lcs_length(left: str, right: str) -> int:
    """Compute the LCS length using the bit-vector algorithm of Crochemore et al. (2001)."""
    position_masks: dict[str, int] = {}
    for index, char in enumerate(right):
        position_masks[char] = position_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(right)) - 1
    for char in left:
        matches = unmatched & position_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - unmatched.bit_count()
