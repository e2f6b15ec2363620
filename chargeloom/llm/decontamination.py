"""Detect benchmark passages in documents using a prefix-filtered join on word shingles.

A *window* is a sequence of consecutive words from a benchmark item. A text that matches it with c
substituted words is missing at most c * (shingle width) of its shingles. The text must therefore
contain a shingle from the window's *prefix*: the c * (shingle width) + 1 shingles that are rarest
in the corpus. Only prefix shingles are used as join keys, so a very common phrase is never joined
on unless the window has nothing rarer. The position of a matching shingle determines the window's
alignment, and each candidate is then verified word by word.

Document texts are never shuffled, and there is no limit on benchmark size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.llm.batches import (
    Ragged,
    ragged_arange,
    iter_text_slices,
    make_text_udf,
)
from chargeloom.llm.rows import (
    document_key,
    let,
    named_struct,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from chargeloom.llm.sieve import Sieve
from chargeloom.llm.words import Words, byte_classes, shingles
from chargeloom.scaling.checkpoints import Measured, checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup

SHINGLE_WORDS = 4

_WORD_BYTES = byte_classes(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    changed_words: int = 0,
) -> DataFrame:
    """Annotate documents with their overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    item is split into sliding windows of ``window_words`` words; a shorter item is a single window.
    A window matches a document with up to ``changed_words`` substitutions. The limit is lowered if
    that many substitutions could leave none of the window's shingles intact.

    Adds ``n_words``, ``n_hit`` (words covered by a match), ``n_items``, ``item_ids`` (sorted),
    ``hit_spans`` (ranges of matched words, from ``start`` inclusive to ``end`` exclusive) and
    ``contaminated``. Null text has no words, and an item without words produces no windows.
    Duplicate items count once. An item with a null ``item_id`` still matches words but is excluded
    from ``item_ids`` and ``n_items``.
    """
    if window_words < SHINGLE_WORDS:
        raise ValueError(f"A window needs at least {SHINGLE_WORDS} words.")
    texts = docs.select(document_key().alias("document"), sanitize_text().alias("text"))
    windows = checkpoint(_build_item_windows(benchmark, window_words))
    prefixes = _select_prefix_shingles(
        windows.drop("item_id").distinct(), texts, changed_words
    )
    matches = checkpoint(_find_window_matches(texts, prefixes, window_words))
    window_items = checkpoint_and_measure(
        windows.select("window", "item_id").distinct()
    )
    document_matches = (
        join_lookup(matches, window_items, ["window"])
        .groupBy("document")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("spans"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )

    def count_words(batch: pa.Array) -> list:
        return [_tokenize(batch).starts.sizes]

    docs_with_counts = with_struct_fields(
        docs, make_text_udf(count_words, "n_words BIGINT")(sanitize_text())
    )
    return join_document_results(docs_with_counts, document_matches, _summarize_matches)


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return a row per ``item_id`` and ``window``, with the window's ``words`` and ``shingles``."""

    def tokenize_items(batch: pa.Array) -> list:
        words = _tokenize(batch)
        word_strings = words.spelled(np.arange(len(words.ends)))
        hashes = shingles(words.hashes(), SHINGLE_WORDS, whole_if_short=True)
        return [
            Ragged(word_strings, words.starts.bounds).to_lists(),
            _as_signed(hashes).to_lists(),
        ]

    tokenize_udf = make_text_udf(
        tokenize_items, "words ARRAY<STRING>, shingles ARRAY<BIGINT>"
    )
    window_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        with_struct_fields(
            benchmark.select("item_id", "text"), tokenize_udf(sanitize_text())
        )
        .withColumn("first", F.explode(F.when(F.size("words") > 0, window_starts)))
        .select(
            "item_id",
            F.slice("words", "first", window_words).alias("words"),
            F.slice("shingles", "first", window_words - SHINGLE_WORDS + 1).alias(
                "shingles"
            ),
        )
        .withColumn("window", F.array_join("words", " "))
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, changed_words: int
) -> Measured:
    """Select each window's rarest shingles, with their ``offset`` and its allowed ``changes``."""
    max_changes = F.least(
        F.lit(changed_words), F.floor((F.size("shingles") - 1) / SHINGLE_WORDS)
    )
    window_shingles = _materialize_with_widths(
        windows.select(
            "window",
            "words",
            max_changes.alias("changes"),
            F.posexplode("shingles").alias("offset", "shingle"),
        )
    )

    def count_shingles(
        batch: pa.RecordBatch, words: Words, found: np.ndarray, positions: np.ndarray
    ) -> dict:
        return dict(zip(("shingle", "count"), np.unique(found, return_counts=True)))

    corpus_counts = _scan_shingles(
        texts.select("text"),
        window_shingles,
        count_shingles,
        "shingle BIGINT, count BIGINT",
    )
    window_counts = window_shingles.frame.select("shingle", F.lit(1).alias("count"))
    frequencies = (
        corpus_counts.union(window_counts)
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "offset"))
    return _materialize_with_widths(
        join_lookup(
            window_shingles.frame, checkpoint_and_measure(frequencies), ["shingle"]
        )
        .withColumn("rank", rank)
        .where(F.col("rank") <= F.col("changes") * SHINGLE_WORDS + 1)
        .drop("rank", "count")
    )


def _find_window_matches(
    texts: DataFrame, prefixes: Measured, window_words: int
) -> DataFrame:
    """Return each ``window`` matched in a ``document``, with its ``start`` word and ``length``."""

    def extract_context(
        batch: pa.RecordBatch, words: Words, found: np.ndarray, positions: np.ndarray
    ) -> dict:
        bounds = words.starts.bounds
        doc_indices = np.searchsorted(bounds, positions, side="right") - 1
        context_starts = np.maximum(positions - window_words + 1, bounds[doc_indices])
        sizes = (
            np.minimum(positions + window_words, bounds[doc_indices + 1])
            - context_starts
        )
        context_words = words.spelled(
            np.repeat(context_starts, sizes) + ragged_arange(sizes)
        )
        return {
            "document": batch["document"].take(doc_indices),
            "shingle": found,
            "place": positions - bounds[doc_indices],
            "before": positions - context_starts,
            "nearby": Ragged.from_sizes(context_words, sizes).to_lists(),
        }

    key_type = texts.schema["document"].dataType.simpleString()
    fields = "shingle BIGINT, place BIGINT, before BIGINT, nearby ARRAY<STRING>"
    candidates = checkpoint(
        _scan_shingles(
            texts, prefixes, extract_context, f"document {key_type}, {fields}"
        )
    )

    window_start = F.col("before") - F.col("offset")
    length = F.size("words")
    in_bounds = (window_start >= 0) & (window_start + length <= F.size("nearby"))
    mismatches = F.zip_with(
        F.slice("nearby", window_start + 1, length),
        "words",
        lambda actual, expected: actual != expected,
    )
    return (
        join_lookup(candidates, prefixes, ["shingle"])
        .where(
            F.when(
                in_bounds, F.size(F.array_remove(mismatches, False)) <= F.col("changes")
            )
        )
        .selectExpr(
            "document", "window", "place - offset AS start", "size(words) AS length"
        )
    )


def _scan_shingles(
    texts: DataFrame, targets: Measured, build_columns: Callable, schema: str
) -> DataFrame:
    """Scan ``texts`` for shingles that may be in ``targets`` and apply ``build_columns`` to them.

    The callback receives a batch, its words, the candidate shingle hashes and the index of each
    candidate's first word. Candidates may include false positives.
    """
    find_candidates = Sieve.of(targets.frame, F.col("shingle"), targets.rows).in_tasks()
    widths = targets.metrics["widths"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[row_slice]
            for full_batch in batches
            for row_slice in iter_text_slices(full_batch["text"])
        ):
            words = _tokenize(batch["text"])
            word_hashes = words.hashes()
            for width in widths:
                doc_shingles = shingles(word_hashes, width)
                candidate_indices = find_candidates(doc_shingles.values)
                doc_indices = (
                    np.searchsorted(
                        doc_shingles.bounds, candidate_indices, side="right"
                    )
                    - 1
                )
                positions = (
                    candidate_indices
                    - doc_shingles.bounds[doc_indices]
                    + word_hashes.bounds[doc_indices]
                )
                yield pa.record_batch(
                    build_columns(
                        batch,
                        words,
                        _as_signed(doc_shingles).values[candidate_indices],
                        positions,
                    )
                )

    return texts.mapInArrow(scan_partition, schema)


def _materialize_with_widths(window_shingles: DataFrame) -> Measured:
    """Checkpoint the rows and collect their shingle ``widths``, which are smaller for short items."""
    return checkpoint_and_measure(
        window_shingles,
        widths=F.collect_set(F.least(F.size("words"), F.lit(SHINGLE_WORDS))),
    )


def _summarize_matches(found: Column) -> Column:
    item_ids = F.sort_array(F.coalesce(found.item_ids, F.array()))
    span_positions = F.transform(
        F.coalesce(found.spans, F.array()),
        lambda span: F.sequence(span.start, span.start + span["length"] - 1),
    )

    def build_summary(hit_positions: Column) -> Column:
        first_positions = F.filter(
            hit_positions,
            lambda pos, i: ~F.get(hit_positions, i - 1).eqNullSafe(pos - 1),
        )
        last_positions = F.filter(
            hit_positions,
            lambda pos, i: ~F.get(hit_positions, i + 1).eqNullSafe(pos + 1),
        )
        spans = F.zip_with(
            first_positions,
            last_positions,
            lambda first, last: named_struct(start=first, end=last + 1),
        )
        return named_struct(
            n_hit=F.size(hit_positions).cast("bigint"),
            n_items=F.size(item_ids).cast("bigint"),
            item_ids=item_ids,
            hit_spans=spans,
            contaminated=F.size(hit_positions) > 0,
        )

    return let(F.sort_array(F.array_distinct(F.flatten(span_positions))), build_summary)


def _tokenize(texts: pa.Array) -> Words:
    return Words.find(pc.ascii_lower(texts), _WORD_BYTES)


def _as_signed(hashes: Ragged) -> Ragged:
    return Ragged(hashes.values.view(np.int64), hashes.bounds)
