"""Tests that sequence packing preserves every document's token IDs with little padding."""

import json
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeloom.llm.packing import (
    build_sequences,
    split_into_pieces,
    packing_manifest,
    assign_pieces_to_sequences,
)
from chargeloom.llm.packing_plan import (
    enumerate_combinations,
    length_weights,
    plan_sequences,
    solve_repeats,
)
from chargeloom.llm.queries import pack_documents
from chargeloom.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df

FRAGMENTS = [*"a1 \n\t.,'é  \x85\x1f🙂日", "'s", "  ", "the", "<|endoftext|>"]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4)
)
def test_chunked_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        encoder.encode(pa.array(texts, pa.string())).ids.to_lists().to_pylist()
        == expected
    )


def test_encoding_is_correct_when_chunk_cache_is_full(spark, tokenizer, monkeypatch):
    monkeypatch.setattr("chargeloom.llm.tokens._REMEMBERED_CHUNKS", 5)
    encoder = Encoder(spark)
    for text in (
        "one two three",
        "four three two five six seven",
        "seven six one two",
        "",
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).ids[0].tolist() == expected


def test_rejects_tokenizer_with_normalizer(spark, tokenizer, tmp_path):
    tokenizer_config = json.loads(tokenizer.to_str()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(spark, str(tmp_path / "other.json"))


@settings(deadline=None, max_examples=25)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**11]), min_size=1, max_size=40))
def test_packing_plan_assigns_every_piece_exactly_once(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assigned_counts = Counter()
    for lengths, repeats in plan:
        assert 0 < sum(lengths) <= len(counts) and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert [assigned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_solve_repeats_satisfies_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(1).integers(0, 1000, 64))
    combinations = enumerate_combinations(64)
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array(
        [np.bincount(combination, minlength=65) for combination in combinations]
    ).T
    gradient = matrix.T @ (length_weights(64) * (matrix @ repeats - histogram))

    assert repeats.min() >= 0 and gradient.min() > -1
    assert np.abs(gradient[repeats > 0]).max() < 1


def test_sequences_preserve_token_ids_of_edge_case_documents(spark, tokenizer):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumns(
        {"length": F.lit(0), "offset": F.lit(0)}
    )
    sequences = build_sequences(
        assign_pieces_to_sequences(split_into_pieces(docs_df, window=64), 64), 64, 7
    ).collect()

    actual, expected = Counter(), Counter()
    for sequence in sequences:
        token_ids, end = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, start in sequence.pieces:
            assert offset == end
            end += length
            actual[doc_id, start, *token_ids[offset:end]] += 1
        assert token_ids[end:] == [7] * (64 - end)
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, pos, *token_ids[pos : pos + 64])
            for pos in range(0, len(token_ids), 64)
        )
    assert actual == expected


def test_packs_all_sample_tokens_with_little_padding(
    spark, sample_dir, sample_docs, tokenizer
):
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in sample_docs
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = pack_documents(spark, sample_dir).collect()
    for doc_id, start, length, checksum, n_doc_tokens, _, _ in sorted(pieces):
        assert (start, n_doc_tokens) == (
            doc_offsets[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        doc_offsets[doc_id] += length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sum(sequence_lengths.values()) > 0.98 * 1024 * len(sequence_lengths)


def test_empty_input_produces_empty_manifest(spark):
    assert packing_manifest(create_documents_df(spark, [])).count() == 0


def test_rejects_pieces_longer_than_context_window(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        assign_pieces_to_sequences(
            spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8
        )
