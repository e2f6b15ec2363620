"""Tests that shared-segment detection uses little storage and misses no matches across partitions."""

import random

from chargeloom.llm.line_dedup import SEGMENTS_PER_LANE_SETTING, remove_repeated_lines
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_same_rows, settings


def test_unrelated_lines_use_minimal_storage(spark, stored_sizes):
    docs = [
        (doc_id, random.Random(doc_id).randbytes(2000).hex()) for doc_id in range(200)
    ]
    assert_same_rows(
        remove_repeated_lines(create_documents_df(spark, docs)).select(
            "doc_id", "text"
        ),
        docs,
    )
    assert sum(stored_sizes) < sum(len(text) for _, text in docs) / 10


def test_partitioning_segments_misses_no_duplicates(spark):
    rng, docs = random.Random(4), []
    for doc_id in range(400):
        line = generate_text(doc_id, 200)[: rng.randint(20, 500)]
        edited = list(line)
        # Synthetic edits: exactly the maximum allowed for the line.
        for pos in rng.sample(range(len(line)), len(line) // 20):
            edited[pos] = "#" + line[pos] * rng.randint(0, 1)
        docs.append((doc_id, f"{line}\n{''.join(edited)}"))

    with settings(spark, {SEGMENTS_PER_LANE_SETTING: "20"}):
        deduped_df = remove_repeated_lines(create_documents_df(spark, docs))
    assert_same_rows(
        deduped_df.select("doc_id", "n_removed"), [(doc_id, 1) for doc_id, _ in docs]
    )


def test_finds_duplicates_in_large_bucket_with_shared_prefix(spark, crowding):
    lines = [
        generate_text(1, 20)[:45] + random.Random(seed).randbytes(15).hex()
        for seed in range(200)
    ]
    # Synthetic edits: the only segment a line still shares with its variant is in the common prefix.
    variants = [
        f"{line[:20]}#{line[21:52]}#{line[53:67]}#{line[68:]}" for line in lines
    ]
    docs_df = create_documents_df(
        spark, list(enumerate(map("\n".join, zip(lines, variants))))
    )
    assert_same_rows(
        remove_repeated_lines(docs_df).select("doc_id", "text"), enumerate(lines)
    )
