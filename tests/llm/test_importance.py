"""Tests that importance resampling selects target-like documents and samples by weight."""

import random

import numpy as np
import pytest

from chargeloom.llm.importance import (
    SelectionConfig,
    kth_largest,
    log_ratios,
    select_by_importance,
)
from chargeloom.llm.queries import select_quality_documents
from chargeloom.llm.tables import read_table, high_quality_doc_ids
from chargeloom.session import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text


def test_selection_matches_held_out_quality_labels(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    selection_df = select_by_importance(
        docs_df, high_quality_doc_ids(spark, sample_dir).where("doc_id % 3 > 0")
    )
    held_out_df = read_table(spark, sample_dir, "labels").where(
        "doc_id % 3 = 0 AND toxic = 0"
    )
    labelled_df = selection_df.join(held_out_df, "doc_id").selectExpr(
        "quality", "int(kept) AS kept"
    )
    selection_rates = dict(labelled_df.groupBy("quality").avg("kept").collect())
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.05


def test_query_returns_kept_flag_for_every_document(spark, sample_dir, sample_docs):
    kept_flags = [
        row.kept for row in select_quality_documents(spark, sample_dir).collect()
    ]
    assert len(kept_flags) == len(sample_docs) and 0.7 < np.mean(kept_flags) < 0.9


def test_fixed_size_selection_uses_gumbel_top_k(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n % 50, 20)) for n in range(3000)]
    )
    config = SelectionConfig(size=700, temperature=1)
    rows = select_by_importance(
        docs_df, docs_df.where("doc_id < 500"), config
    ).collect()
    ranked_rows = sorted(rows, key=lambda row: -row.sampling_key)
    noise = [row.sampling_key - row.log_weight for row in rows]

    assert [row.kept for row in ranked_rows] == [True] * 700 + [False] * 2300
    assert np.mean(noise) == pytest.approx(np.euler_gamma, abs=0.07)
    assert np.var(noise) == pytest.approx(np.pi**2 / 6, abs=0.2)


def test_log_ratios_ignore_insignificant_count_differences():
    raw_counts, target_counts = np.array(
        [[4000, 4000, 400, 3, 0], [1010, 990, 0, 0, 0]]
    )
    baseline, similar, underrepresented, rare, unseen = log_ratios(
        raw_counts, target_counts
    )
    assert (
        underrepresented < -4
        and baseline > 0
        and [similar, rare, unseen] == pytest.approx([baseline] * 3)
    )


def test_kth_largest_is_exact_with_ties(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(0, 9) for _ in range(4000)] + [1.0] * 2000
    df = create_local_df(spark, zip(values), "value DOUBLE")
    expected = [np.inf, *sorted(values, reverse=True), min(values)]
    for k in (0, 1, 777, 3000, 6000, 6001):
        assert kth_largest(df, k) == expected[k]


def test_empty_target_set_keeps_all_documents_with_tokens(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    rows = select_by_importance(docs_df, docs_df.where("doc_id IS NULL")).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        row.kept == bool((row.text or "").split()) and row.log_weight == 0
        for row in rows
    )
