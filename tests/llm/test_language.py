"""Tests for cross-parsing against naive substring search and for language ID on held-out texts."""

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from chargeloom.llm.batches import text_bytes
from chargeloom.llm.language import identify_languages, build_language_samples
from chargeloom.llm.queries import predict_document_languages
from chargeloom.llm.suffix_automaton import SEGMENT_BYTES, build_parser, count_phrases
from chargeloom.session import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text


def phrases(text, sample):
    count, phrase = 0, ""
    for i, char in enumerate(text):
        phrase += char
        if i % SEGMENT_BYTES == 0 or phrase not in sample:
            count, phrase = count + 1, char
    return count


@given(
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=5),
    st.text("abc", max_size=60),
)
@example(["abc" * 700, "b"], "abc" * 200)
def test_count_phrases_uses_greedy_longest_match(texts, sample):
    counts = count_phrases(text_bytes(pa.array(texts)), [build_parser(sample.encode())])
    assert counts[:, 0].tolist() == [phrases(text, sample) for text in texts]


def test_predicts_language_of_held_out_documents(spark, sample_dir, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample("documents")}
    predictions = predict_document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]

    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(is_correct) > len(labels) / 5 and sum(is_correct) >= 0.98 * len(
        is_correct
    )


def test_samples_respect_size_limit_and_skip_uninformative_rows(spark):
    rows = [
        (lang, generate_text(seed, 200))
        for seed in range(50)
        for lang in ("aa", "bb", None)
    ]
    rows += [("cc", None), ("cc", "12 34"), *[("dd", "Twice told.")] * 2]
    labelled_df = create_local_df(spark, rows, "lang STRING, text STRING")
    samples = build_language_samples(labelled_df, max_total_chars=3000)

    assert {lang: len(text) for lang, text in samples.items()} == {
        "aa": 1000,
        "bb": 1000,
        "dd": 11,
    }
    assert build_language_samples(labelled_df.limit(0)) == {}
    with pytest.raises(ValueError, match="3 languages"):
        build_language_samples(labelled_df, max_total_chars=500)


def test_language_with_tiny_sample_is_predicted_only_for_similar_text(spark):
    samples = {"rich": generate_text(0, 3000), "stray": "Qq"}
    docs_df = create_documents_df(
        spark, [(1, generate_text(1, 100)), (2, generate_text(2, 10)), (3, "qq")]
    )
    predictions = {
        row.doc_id: row.lang_pred
        for row in identify_languages(docs_df, samples).collect()
    }
    assert predictions == {1: "rich", 2: "rich", 3: "stray"}


def test_handles_edge_cases_ties_and_misleading_prefixes(spark):
    english = "the quick brown fox jumps over the lazy dog "
    samples = {
        "first": generate_text(0, 3000),
        "tied": generate_text(0, 3000),
        "en": english * 400,
    }
    rows = [
        (1, "42 ... ★"),
        (2, english),
        (3, english * 100 + generate_text(8, 50_000)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = create_documents_df(spark, rows)
    predictions = {
        row.doc_id: row[-2:] for row in identify_languages(docs_df, samples).collect()
    }

    assert {predictions[doc_id] for doc_id in (1, 9001, 9002, 9003)} == {("und", 0)}
    assert (predictions[2][0], predictions[3][0]) == ("en", "first") and predictions[3][
        1
    ] == pytest.approx(0.5)
    assert {row.lang_pred for row in identify_languages(docs_df, {}).collect()} == {
        "und"
    }
