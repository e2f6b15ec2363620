"""Build blocking keys from rare features, so that similar texts always share a key.

This is prefix filtering (Chaudhuri et al., 2006). If a similar text lacks at most d of a text's
features, then under any global ordering their first d + 1 features overlap. Ordering rare features
first gives different keys to texts that share only boilerplate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeloom.llm.batches import (
    Ragged,
    ragged_arange,
    iter_text_slices,
    make_text_udf,
)
from chargeloom.llm.rows import with_struct_fields
from chargeloom.llm.tiles import Similarity

# Number of buckets for counting features. Collisions perturb the ordering but never lose a match.
_HASH_BUCKETS = 1 << 20

# Fallback key for texts with so few features that a similar text might share none of them.
_NO_FEATURES_KEY = 0


def with_rarest_features(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Add ``keys``: the rarest features of ``text``, with prefix length set by ``similarity``."""
    frequencies = texts.sparkSession.sparkContext.broadcast(
        _feature_frequencies(texts, similarity)
    )

    def select_prefix_keys(batch: pa.Array) -> list:
        features, max_missing = similarity.features(batch)
        rarest_first = np.lexsort(
            (frequencies.value[features.values % _HASH_BUCKETS], features.owners)
        )
        sorted_features = Ragged(
            features.values[rarest_first].view(np.int64), features.bounds
        )
        keys = sorted_features.where(
            ragged_arange(sorted_features.sizes)
            <= np.repeat(max_missing, sorted_features.sizes)
        )
        needs_fallback = sorted_features.sizes <= max_missing
        all_keys = np.insert(
            keys.values, keys.bounds[1:][needs_fallback], _NO_FEATURES_KEY
        )
        return [Ragged.from_sizes(all_keys, keys.sizes + needs_fallback).to_lists()]

    return with_struct_fields(
        texts, make_text_udf(select_prefix_keys, "keys ARRAY<BIGINT>")("text")
    )


def _feature_frequencies(texts: DataFrame, similarity: Similarity) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_HASH_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                np.add.at(
                    counts,
                    similarity.features(batch["text"][row_slice])[0].values
                    % _HASH_BUCKETS,
                    1,
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_features, "slot BIGINT, count BIGINT"
    )
    buckets, totals = partial_counts.groupBy("slot").sum("count").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), _HASH_BUCKETS)
