"""Test benchmark overlap detection against a brute-force n-gram search."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from chargeloom.llm.decontamination import mark_contamination
from chargeloom.llm.queries import find_benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def tokenize_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def compute_expected_overlaps(docs, items):
    """Yield (document ID, word count, matched word count, matched item IDs) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize_words(text)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index[tokens[start : start + 10]].add(item_id)
    for doc_id, text in docs:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(tokens), len(matched_positions), sorted(matched_ids)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def test_sample_overlaps_match_brute_force(spark, sample_dir, sample, sample_docs):
    items = [(item["item_id"], item["text"]) for item in sample("benchmark")]
    expected = []
    for *doc_stats, item_ids in compute_expected_overlaps(sample_docs, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*doc_stats, len(item_ids), digest, bool(item_ids)))
    actual = find_benchmark_overlap(spark, sample_dir).drop("item_ids", "hit_spans")
    assert any(row[-1] for row in expected)
    assert_same_rows(actual, expected)


def test_short_overlapping_and_edge_case_items_match_brute_force(spark, crowding):
    passage = words(random.Random(5), 30)
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (2, ", ".join(passage[5:18]).upper()),
        (3, "one"),
        (4, "again again"),
        (5, "Again " * 12),
        (6, " ".join(passage[20:26])),
        (None, generate_text(3, 60)),
        (7, None),
        (8, " -- "),
    ]
    spans = [(0, 30), (0, 9), (9, 19), (20, 30), (21, 30), (3, 15)]
    docs = [
        (n, "_".join(passage[a:b])) for n, (a, b) in enumerate(spans)
    ] + EDGE_CASE_DOCUMENTS

    marked = mark_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert_same_rows(
        marked.select("doc_id", "n_words", "n_hit", "item_ids"),
        compute_expected_overlaps(docs, items),
    )


@pytest.mark.parametrize("changed_words", [0, 1])
def test_single_word_substitution_matches_only_when_allowed(spark, changed_words):
    item = [f"w{number}" for number in range(10)]
    variants = [[*item[:i], "other", *item[i + 1 :]] for i in range(10)]
    texts = [
        ["before", *variant] for variant in (*variants, ["two", *item[1:9], "off"])
    ]
    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))

    marked = mark_contamination(
        docs, create_benchmark_df(spark, [(1, " ".join(item))]), 10, changed_words
    )
    spans = [row.hit_spans for row in sorted(marked.collect())]
    assert spans == [[(1, 11)] * changed_words] * 10 + [[]]
