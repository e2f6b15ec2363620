"""Rule-based line filtering, with rejection of documents that lose too much text as a result.

All logic uses built-in, row-level column expressions, so no shuffle is required.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.rows import let, named_struct, sanitize_text, with_struct_fields

# Symbols that are rare in prose, terminal punctuation, and navigation menu separators.
SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?…。！？؟।"
MENU_SEPARATORS = "|»›•·"

MENU_ENTRIES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "sign in",
    "sign up",
    "skip to content",
)

BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_RULES = ("navigation", "boilerplate", "punctuation")
_OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"
_REPEAT_WINDOW = 3
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class LineRules:
    """Phrase lists and thresholds for the line-level and document-level quality filters."""

    menu_entries: tuple[str, ...] = MENU_ENTRIES
    max_menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    free_signs: int = 3
    max_sign_share: float = 0.1
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Remove lines flagged by ``first_failed_rule`` and mark which documents pass the quality checks.

    Adds these metrics for the original text, with words split on ASCII whitespace:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line), ``n_repeat_words`` (words in a trigram that occurs more than once in the text) and
    ``base_failed`` (too few words, or too many repeated words).

    Also adds the cleaning results: ``clean_text``, the number of lines removed by each rule
    (``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``), ``lost_share`` (the
    fraction of characters removed) and ``kept`` (not ``base_failed``, and within ``max_lost_share``).
    Null or empty text scores 0 on every metric and fails the minimum word count.
    """

    def evaluate_text(text: Column) -> Column:
        labeled_lines = F.transform(
            F.split(text, "\n"),
            lambda line: named_struct(text=line, rule=first_failed_rule(line, rules)),
        )
        return let(
            labeled_lines,
            lambda lines: let(_tokenize(text), partial(_compute_metrics, text, lines)),
        )

    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    passes_filters = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    with_metrics = with_struct_fields(docs, let(sanitize_text(), evaluate_text))
    return with_struct_fields(
        with_metrics, named_struct(base_failed=base_failed, kept=passes_filters)
    )


def first_failed_rule(line: Column, rules: LineRules = LineRules()) -> Column:
    """Return the name of the first rule that ``line`` fails, or null. Blank lines always pass.

    * ``navigation``: a common menu entry, or short entries delimited by two or more separators.
    * ``boilerplate``: a short line that contains a boilerplate phrase.
    * ``punctuation``: no sentence-ending punctuation, or too many symbols and exclamation marks.
    """
    n_chars = F.length(line)
    n_separators = _count_characters(line, MENU_SEPARATORS)
    short_line = F.when(n_chars <= rules.max_notice_chars, F.lower(line))
    is_menu = let(
        n_separators,
        lambda count: (count >= 2)
        & (n_chars <= (count + 1) * rules.max_menu_entry_chars),
    ) | F.btrim(short_line, F.lit(f" \t\r{SENTENCE_MARKS}{MENU_SEPARATORS}")).isin(
        *rules.menu_entries
    )
    phrases = F.lit(list(rules.boilerplate_phrases)).cast("array<string>")
    is_boilerplate = let(
        short_line, lambda text: F.exists(phrases, lambda phrase: text.contains(phrase))
    )
    has_sentence_mark = F.exists(
        F.lit(list(SENTENCE_MARKS)), lambda mark: line.contains(mark)
    )
    max_symbols = F.greatest(n_chars * rules.max_sign_share, F.lit(rules.free_signs))
    return (
        F.when(~_has_word(line), F.lit(None))
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(
            ~has_sentence_mark | (_count_characters(line, f"{SYMBOLS}!") > max_symbols),
            "punctuation",
        )
    )


def _compute_metrics(text: Column, lines: Column, words: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rule == rule))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count_characters(text, SYMBOLS),
        "n_dup_lines": let(F.filter(lines.text, _has_word), _count_duplicates),
        "n_repeat_words": F.when(
            F.size(words) > _REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
        **{f"n_{rule}_lines": count_failures(rule) for rule in _RULES},
    }
    removed_text = F.array_join(
        F.filter(lines, lambda line: line.rule.isNotNull()).text, ""
    )
    return named_struct(
        **{name: count.cast("bigint") for name, count in counts.items()},
        lost_share=F.length(removed_text)
        / F.greatest(F.length(text) - F.size(lines) + 1, F.lit(1)),
        clean_text=F.array_join(
            F.filter(lines, lambda line: line.rule.isNull()).text, "\n"
        ),
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into an integer, with its hash in the high bits and its position in the low
    bits. Sorting these yields a few candidates, and only those are sorted and compared as strings.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [F.get(words, position + offset) for offset in range(_REPEAT_WINDOW)]

    def decode_entry(entry: Column) -> Column:
        position = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return named_struct(
            window=F.concat_ws(" ", *get_ngram(position)), place=position
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW),
        lambda position: F.xxhash64(*get_ngram(position))
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(position),
    )
    candidates = _filter_duplicate_keys(
        hashed, lambda entry: entry.bitwiseAND(~_POSITION_MASK)
    )
    repeated = _filter_duplicate_keys(
        F.transform(candidates, decode_entry), lambda entry: entry.window
    )
    word_positions = F.transform(
        repeated.place, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``entries`` whose ``key`` is not unique; an entry may be returned twice.

    Sorting the entries must also order them by ``key``.
    """

    def collect_adjacent_duplicates(sorted_entries: Column) -> Column:
        def pair_if_same_key(entry: Column, idx: Column) -> Column:
            next_entry = F.get(sorted_entries, idx + 1)
            return F.when(key(entry) == key(next_entry), F.array(entry, next_entry))

        return F.flatten(F.array_compact(F.transform(sorted_entries, pair_if_same_key)))

    return let(F.sort_array(entries), collect_adjacent_duplicates)


def _tokenize(text: Column) -> Column:
    for whitespace in _OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(f" {_OTHER_WHITE_SPACE}")) != ""


def _count_characters(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]"))
