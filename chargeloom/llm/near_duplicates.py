"""Detect near-duplicate documents with SuperMinHash LSH, verifying candidates on full shingle sets."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.batches import SLICE_BYTES, Ragged, make_text_udf
from chargeloom.llm.linking import find_duplicates, content_hash
from chargeloom.llm.rows import (
    document_key,
    named_struct,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from chargeloom.llm.superminhash import band_keys, compute_signatures
from chargeloom.llm.tiles import hamming_distance, parity_sketches
from chargeloom.llm.words import Words, byte_classes, shingles
from chargeloom.scaling.checkpoints import checkpoint

_WORD_BYTES = byte_classes(r"[^\x20\x09-\x0D]")
_SKETCH_WORDS = 16


def mark_near_duplicates(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    bands: int = 48,
    rows_per_band: int = 5,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``kept``, which is true for one document per cluster.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``similarity``; a text with fewer than
    ``shingle_words`` words forms a single shingle. ``component_id`` is the minimum ``doc_id`` in the
    connected component. Documents with null text or no words are never linked and are always kept.

    Every candidate pair is verified on the full sets. With the default bands, the false negative rate
    is about two in a million at similarity 0.75, and five in a billion at 0.8.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1.")
    jaccard = _Jaccard(Fraction(similarity).limit_denominator(10**6), shingle_words)

    def compute_lsh_keys(texts: pa.Array) -> tuple:
        sets = jaccard.sets(texts)
        keys = band_keys(
            compute_signatures(sets, bands * rows_per_band)[sets.sizes > 0], bands
        )
        return (
            sets.sizes,
            Ragged.from_sizes(keys.ravel(), bands * (sets.sizes > 0)).to_lists(),
        )

    text = F.col("text")
    texts = docs.select(
        document_key().alias("place"), sanitize_text().alias("text")
    ).withColumns({"member": content_hash(text), "size": F.octet_length(text)})
    lsh_udf = make_text_udf(compute_lsh_keys, "n_shingles BIGINT, keys ARRAY<BIGINT>")
    keyed = checkpoint(with_struct_fields(texts, lsh_udf(text)).drop("text"))
    duplicates = find_duplicates(
        keyed.where("n_shingles > 0"), texts.select("member", "text"), jaccard
    )
    results = (
        keyed.select("place", "n_shingles")
        .unionByName(duplicates, allowMissingColumns=True)
        .groupBy(F.col("place").alias("document"))
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(F.coalesce("first", "place").doc_id).alias("component_id"),
            (F.count("first") == 0).alias("kept"),
        )
    )
    return join_document_results(docs, results, _dedup_result)


@dataclass(frozen=True)
class _Jaccard:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction
    shingle_words: int

    batch_bytes = SLICE_BYTES

    def sets(self, texts: pa.Array) -> Ragged:
        word_hashes = Words.find(pc.ascii_lower(texts), _WORD_BYTES).hashes()
        return shingles(word_hashes, self.shingle_words, whole_if_short=True).distinct()

    def among(self, texts: pa.Array) -> "_OverlapTest":
        return _OverlapTest(self.threshold, self.sets(texts))

    def features(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        sets = self.sets(texts)
        max_distance = 1 - self.threshold
        return sets, sets.sizes * max_distance.numerator // max_distance.denominator


class _OverlapTest:
    def __init__(self, threshold: Fraction, shingle_sets: Ragged):
        self._common, self._whole = threshold.as_integer_ratio()
        self._sets = shingle_sets
        self._sizes = self._sets.sizes
        self._sketches = parity_sketches(self._sets, _SKETCH_WORDS)

    def plausible(
        self, text_idx: np.ndarray | int, candidates: np.ndarray
    ) -> np.ndarray:
        size = self._sizes[text_idx]
        sizes = self._sizes[candidates]
        min_sym_diff = np.maximum(
            np.abs(sizes - size), hamming_distance(self._sketches, text_idx, candidates)
        )
        return self._similar(size + sizes, min_sym_diff)

    def confirms(self, text_idx: int, candidate: int) -> bool:
        merged = np.sort(
            np.concatenate((self._sets[text_idx], self._sets[candidate])), kind="stable"
        )
        return self._similar(
            len(merged), len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1])
        )

    def _similar(self, total_size: np.ndarray | int, sym_diff_size: np.ndarray | int):
        return (total_size - sym_diff_size) * self._whole >= (
            total_size + sym_diff_size
        ) * self._common


def _dedup_result(found: Column) -> Column:
    return named_struct(
        n_shingles=found.n_shingles, component_id=found.component_id, kept=found.kept
    )
