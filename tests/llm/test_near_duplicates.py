"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
import re

import numpy as np

from chargeloom.llm import linking
from chargeloom.llm.batches import Ragged
from chargeloom.llm.near_duplicates import mark_near_duplicates
from chargeloom.llm.queries import group_near_duplicates
from chargeloom.llm.superminhash import EMPTY, draw_swaps_and_values, compute_signatures
from tests.brute_force.payers import connected_components
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    by_id,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def shingle_set(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        b" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_duplicate_groups(docs):
    shingles = {doc: shingle_set(doc[1]) for doc in docs}

    def is_near_duplicate(left, right):
        n_shared = len(shingles[left] & shingles[right])
        return n_shared > 0 and 100 * n_shared >= 75 * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        )

    canonical = {
        doc: min(group, key=by_id)
        for doc, group in connected_components(shingles, is_near_duplicate).items()
    }
    return [
        (doc[0], len(shingles[doc]), canonical[doc][0], canonical[doc] == doc)
        for doc in docs
    ]


def reference_signature(elements, n_slots):
    """Compute a SuperMinHash signature from each element's full permutation, with no early stopping."""
    signature = [EMPTY] * n_slots
    for element in elements:
        permutation = list(range(n_slots))
        for step in range(n_slots):
            (swap_index,), (hash_value,) = draw_swaps_and_values(
                np.array([element], np.uint64), step, n_slots
            )
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
            signature[permutation[step]] = min(signature[permutation[step]], hash_value)
    return signature


def test_early_stopping_does_not_change_signatures():
    sizes = np.array([0, 1, 2, 5, 30, 200, 0])
    elements = np.random.default_rng(1).integers(0, 2**64, sizes.sum(), np.uint64)
    sets = Ragged.from_sizes(elements, sizes)
    assert compute_signatures(sets, 16).tolist() == [
        reference_signature(sets[i], 16) for i in range(len(sizes))
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(0, 2**64, (2000, 60), np.uint64)
    left, right = (
        compute_signatures(Ragged.from_sizes(subsets.ravel(), np.full(2000, 45)), 128)
        for subsets in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert abs(estimates.mean() - 0.5) < 0.005
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def test_sample_groups_match_brute_force(spark, sample_dir, sample_docs):
    assert_same_rows(
        group_near_duplicates(spark, sample_dir),
        brute_force_duplicate_groups(sample_docs),
    )


def test_large_buckets_transitive_duplicates_and_edge_cases_match_brute_force(
    spark, crowding
):
    rng = random.Random(3)
    original = words(rng, 120)
    long_text = words(rng, 400)
    texts = [long_text[start : start + 100] for start in range(0, 300, 12)]
    texts += [long_text[:64], long_text[:49], long_text[320:384], long_text[320:368]]
    for _ in range(40):
        variant = list(original)
        for _ in range(2):
            for pos in rng.sample(range(120), rng.randint(0, 4)):
                variant[pos] = words(rng, 1)[0]
            texts.append(list(variant))
    doc_ids = rng.sample(range(1000), len(texts))
    docs = [*zip(doc_ids, map(" ".join, texts)), *EDGE_CASE_DOCUMENTS]

    marked_df = mark_near_duplicates(create_documents_df(spark, docs))
    assert_same_rows(marked_df.drop("text"), brute_force_duplicate_groups(docs))


def test_shared_prefix_does_not_trigger_all_pairs_comparison(
    spark, crowding, monkeypatch
):
    texts = [
        f"{generate_text(0, 120)} {generate_text(seed, 60)}" for seed in range(1, 400)
    ]
    docs = list(
        enumerate(texts + [f"{text} {generate_text(-1, 40)}" for text in texts[:60]])
    )
    original_stray_tiles = linking._stray_tiles
    tile_counts = []

    def record_tile_count(members):
        tile_counts.append(original_stray_tiles(members).count())
        return original_stray_tiles(members)

    monkeypatch.setattr(linking, "_stray_tiles", record_tile_count)
    marked_df = mark_near_duplicates(create_documents_df(spark, docs))
    assert_same_rows(marked_df.drop("text"), brute_force_duplicate_groups(docs))
    assert tile_counts == [0]
