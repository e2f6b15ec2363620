"""Tests that incrementally updated token counts match a full re-encoding of the edited text."""

import random

from pyspark.sql import functions as F

from chargeloom.llm.token_trees import EDITS_TYPE, apply_edits, build_token_trees
from chargeloom.session import create_local_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

INSERTS = [
    "",
    " ",
    "  \n",
    "s",
    "'",
    ".",
    "é🙂",
    "<|endof",
    "text|>",
    generate_text(7, 300),
]


def create_edits_df(spark, rows):
    return create_local_df(
        spark, rows, f"text STRING, edits {EDITS_TYPE}, later {EDITS_TYPE}"
    )


def random_edits(rng, text):
    """Return random non-overlapping edits and the text after applying them."""
    offsets = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 6)))
    spans = zip(offsets[::2], offsets[1::2])
    edits = [
        (a, min(b - a, rng.choice([0, 2, 500])), rng.choice(INSERTS)) for a, b in spans
    ]
    for start, length, replacement in reversed(edits):
        text = text[:start] + replacement + text[start + length :]
    return edits, text


def test_token_counts_are_correct_after_two_rounds_of_edits(spark, encoder, tokenizer):
    rng = random.Random(1)
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        generate_text(seed, seed) for seed in range(300)
    ]
    rows, expected = [], []
    for text in texts:
        first_edits, edited_text = random_edits(rng, text or "")
        second_edits, final_text = random_edits(rng, edited_text)
        rows.append((text, first_edits, second_edits))
        expected.append(
            (
                len(tokenizer.encode(text or "")),
                final_text,
                len(tokenizer.encode(final_text)),
            )
        )

    trees_df = build_token_trees(create_edits_df(spark, rows), encoder)
    edited_df = apply_edits(trees_df.withColumn("before", F.col("n_tokens")), encoder)
    final_rows = apply_edits(
        edited_df.withColumnRenamed("later", "edits"), encoder
    ).collect()

    assert [(row.before, row.text, row.n_tokens) for row in final_rows] == expected
    for tree in (
        row[name] for row in final_rows for name in ("char_tree", "token_tree")
    ):
        assert all(
            tree[i] == tree[2 * i] + tree[2 * i + 1] for i in range(1, len(tree) // 2)
        )


def test_edit_to_long_text_reencodes_only_local_context(spark, encoder):
    docs_df = create_edits_df(
        spark, [(generate_text(1, 50_000), [(120_000, 3, "changed")], None)]
    )
    assert (
        0
        < apply_edits(build_token_trees(docs_df, encoder), encoder)
        .first()
        .reencoded_chars
        < 300
    )


def test_handles_null_overlapping_and_out_of_range_edits(spark, encoder, tokenizer):
    cases = [
        ("abcdef", None, "abcdef"),
        ("abcdef", [None, (None, 2, "x"), (1, None, None)], "abcdef"),
        ("abcdef", [(3, 2, "Y"), (1, 3, "X")], "aXYf"),
        ("abcdef", [(2, 0, "1"), (2, 0, "2")], "ab12cdef"),
        ("abcdef", [(-4, 5, "<"), (99, 1, ">"), (3, -2, "|")], "<bc|def>"),
        (None, [(0, 1, "new text")], "new text"),
    ]
    docs_df = build_token_trees(
        create_edits_df(spark, [(*case[:2], None) for case in cases]), encoder
    )
    expected = [(text, len(tokenizer.encode(text))) for *_, text in cases]

    for trees_df in (
        docs_df,
        docs_df.withColumn("char_tree", F.lit(None).cast("array<int>")),
    ):
        assert (
            apply_edits(trees_df, encoder).select("text", "n_tokens").collect()
            == expected
        )
    assert apply_edits(docs_df.limit(0), encoder).collect() == []


def test_rebuilds_malformed_trees(spark, encoder, tokenizer):
    # These trees are deliberately corrupted.
    trees = [
        ([], []),
        ([0, 6], [0]),
        ([0, 6], [0, None]),
        ([0, 6, 6], [0, 9, 9]),
        ([0, 5], [0, 9]),
    ]
    rows = [("abcdef", [(3, 0, " and ")], *pair) for pair in trees]
    schema = (
        f"text STRING, edits {EDITS_TYPE}, char_tree ARRAY<INT>, token_tree ARRAY<INT>"
    )
    edited_df = apply_edits(create_local_df(spark, rows, schema), encoder)

    expected_counts = len(tokenizer.encode("abcdef")), len(
        tokenizer.encode("abc and def")
    )
    assert edited_df.select("n_tokens_before", "n_tokens").collect() == [
        expected_counts
    ] * len(trees)
