"""Tests that line deduplication matches a brute-force pairwise edit distance comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from chargeloom.llm.line_dedup import EditTolerance, remove_repeated_lines, segment_keys
from chargeloom.llm.queries import deduplicate_lines
from tests.brute_force.payers import connected_components
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def add_typos(rng, line, n_edits):
    """Return ``line`` with up to ``n_edits`` random single-character edits."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "q", "ß", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("alphabet", ["abé\xff\x7f", "aéёжю", "a一丁€🙂🙃"])
def test_edit_distance_counts_unicode_characters(alphabet):
    rng = random.Random(7)
    lines = ["".join(rng.choices(alphabet, k=65))]
    for _ in range(25):
        # Add a copy of a previously generated line with a synthetic typo.
        line, pos = rng.choice(lines), rng.randrange(65)
        lines.append(
            line[:pos] + rng.choice(alphabet) + line[pos + rng.randint(0, 1) :]
        )
    pairs = np.triu_indices(len(lines), 1)
    keys = segment_keys(pa.array(lines), EditTolerance())
    is_similar = [
        edit_distance(lines[left], lines[right]) <= 3 for left, right in zip(*pairs)
    ]

    assert (
        EditTolerance().among(pa.array(lines)).plausible(*pairs).tolist() == is_similar
    )
    assert all(
        set(keys[left]) & set(keys[right])
        for left, right in np.transpose(pairs)[is_similar]
    )


def test_distinct_characters_sharing_a_byte_count_as_edits():
    lines = [chr(0x4E00 + offset) * 40 for offset in range(600)]
    pair_filter = EditTolerance().among(pa.array([*lines, lines[0] + "ab"]))
    assert pair_filter.plausible(0, np.arange(1, 601)).tolist() == [False] * 599 + [
        True
    ]


@pytest.mark.parametrize("length", [400, 4000])
def test_prefilter_rejects_candidates_just_over_edit_limit(length):
    line = generate_text(3, 1500)[:length]
    max_edits = length // 20
    # Synthetic edits: exactly the maximum allowed for the line, or one more.
    replacements = ["#" * (max_edits + pos % 2) for pos in range(40)]
    variants = [
        line[:pos] + replacement + line[pos + len(replacement) :]
        for pos, replacement in enumerate(replacements)
    ]
    pair_filter = EditTolerance().among(pa.array([line, *variants]))
    assert pair_filter.plausible(0, np.arange(1, 41)).tolist() == [True, False] * 20


def test_prefilter_rejects_lines_sharing_only_a_prefix():
    words = generate_text(2, 25).split()
    suffixes = (random.Random(seed).sample(words, len(words)) for seed in range(50))
    lines = pa.array([" ".join([generate_text(1, 8), *suffix]) for suffix in suffixes])
    assert EditTolerance().among(lines).plausible(0, np.arange(1, 50)).sum() == 0


@pytest.mark.parametrize(
    "tolerance",
    [EditTolerance(), EditTolerance(3), EditTolerance(0, 5), EditTolerance(5, 6)],
)
def test_lines_within_tolerance_always_share_a_key(tolerance):
    rng = random.Random(1)
    pairs = []
    max_edits = 6 if tolerance.max_edits is None else tolerance.max_edits
    for seed in range(20_000):
        line = generate_text(seed, rng.randint(2, 18))
        n_edits = rng.randint(0, max_edits)
        pair = line, add_typos(rng, line, n_edits)
        min_length = min(map(len, pair))
        if min_length >= tolerance.chars_per_edit and n_edits <= tolerance.edits(
            min_length
        ):
            pairs.append(pair)
    left_keys, right_keys = (
        segment_keys(pa.array(side), tolerance) for side in zip(*pairs)
    )
    assert [
        pair
        for i, pair in enumerate(pairs)
        if not set(left_keys[i]) & set(right_keys[i])
    ] == []


@pytest.mark.parametrize("templated", [0, 60])
def test_large_buckets_and_transitive_duplicates_match_brute_force(
    spark, crowding, templated
):
    rng = random.Random(2)
    lines = [generate_text(seed, 2 + seed) for seed in range(12)]
    suffixes = [
        generate_text(seed, 20)[:40] for seed in range(100, 100 + templated)
    ] + ["-" * 40]
    lines += ["-" * 25 + suffix for suffix in suffixes]
    for _ in range(130):
        original = rng.choice([*lines, *lines[10:12] * 20])
        lines.append(add_typos(rng, original, rng.randint(0, 4)))
    rng.shuffle(lines)
    lines_by_pos = {divmod(i, 5): line for i, line in enumerate(lines)}

    def is_similar(left, right):
        shorter, longer = sorted((lines_by_pos[left], lines_by_pos[right]), key=len)
        is_candidate = (
            len(shorter) >= 20 and len(longer) - len(shorter) <= len(shorter) // 20
        )
        return is_candidate and edit_distance(shorter, longer) <= len(shorter) // 20

    canonical = {
        pos: min(group)
        for pos, group in connected_components(lines_by_pos, is_similar).items()
    }
    docs, expected = [], []
    for doc_id in range(len(lines) // 5 + 1):
        positions = [pos for pos in lines_by_pos if pos[0] == doc_id]
        docs.append((doc_id, "\n".join(lines_by_pos[pos] for pos in positions)))
        deduped_text = "\n".join(
            lines_by_pos[pos] for pos in positions if canonical[pos] == pos
        )
        removed = [
            (pos[1], *canonical[pos]) for pos in positions if canonical[pos] != pos
        ]
        expected.append((doc_id, deduped_text, removed))

    deduped_df = remove_repeated_lines(create_documents_df(spark, docs)).select(
        "doc_id", "text", "removed"
    )
    assert sorted(deduped_df.collect()) == expected


def test_deduplicates_long_paragraphs_with_few_replaced_words(spark):
    originals = [generate_text(count, count) for count in (90, 200, 1000, 5000)]
    variants = [
        " ".join(
            "other" if i % 40 == 9 else word for i, word in enumerate(line.split())
        )
        for line in originals
    ]
    docs_df = create_documents_df(
        spark, [(1, "\n".join(originals)), (2, "\n".join(variants))]
    )
    deduped_df = remove_repeated_lines(docs_df).select("doc_id", "text")
    assert_same_rows(deduped_df, [(1, "\n".join(originals)), (2, "")])


def test_edit_limit_is_exact_for_any_line_length(spark):
    rng, docs, expected = random.Random(3), [], []
    for doc_id in range(1500):
        line = generate_text(doc_id, 500)[: rng.randint(20, rng.choice([200, 2000]))]
        exceeds_limit = doc_id % 3 == 0
        edited = list(line)
        n_edits = len(line) // 20 + exceeds_limit
        stride = rng.choice([1, len(line) // (n_edits + 1), len(line) // n_edits])
        start = rng.randint(0, len(line) - stride * n_edits)
        insert_prob = rng.choice([0, 0.5, 1])
        # Synthetic edits: each "#" costs exactly one edit because the original line has none.
        for pos in range(start, start + stride * n_edits, stride):
            edited[pos] = "#" + line[pos] * (rng.random() < insert_prob)
        docs.append((doc_id, "\n".join(rng.sample([line, "".join(edited)], 2))))
        expected.append((doc_id, 0 if exceeds_limit else 1))

    deduped_df = remove_repeated_lines(create_documents_df(spark, docs))
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), expected)


def test_key_count_scales_linearly_with_line_length():
    lines = [generate_text(count, count) for count in (10, 100, 1000, 10_000, 50_000)]
    keys = segment_keys(pa.array(lines), EditTolerance())
    assert all(
        len(line) // 20 < size < 4 * len(line) for line, size in zip(lines, keys.sizes)
    )


def test_removes_short_lines_only_when_frequent(spark):
    bodies = {n: f"Item {n}." + "\nYes." * (n < 9) + "\n " for n in range(12)}
    docs = [(n, f"Read more.\n{text}") for n, text in bodies.items()]
    extra_docs = [(20, "Read more."), (21, "Read more!"), (22, "\n".join(["Top"] * 10))]
    expected = [(*docs[0], False), *((n, bodies[n], False) for n in range(1, 12))]
    expected += [(20, "", True), (21, "Read more!", False), (22, "Top", False)]

    deduped_df = remove_repeated_lines(create_documents_df(spark, docs + extra_docs))
    assert_same_rows(deduped_df.select("doc_id", "text", "exhausted"), expected)


def test_handles_edge_case_documents(spark):
    line, blank = generate_text(9, 10), " " * 30
    multiline_docs = [
        (1, f"{line}\nshort\n{blank}\n{line}\nshort\n{blank}\n"),
        (2, f"short\n{line}"),
    ]
    changed = {
        multiline_docs[0]: (f"{line}\nshort\n{blank}\nshort\n{blank}\n", 7, 1, False),
        multiline_docs[1]: ("short", 2, 1, True),
        (9011, generate_text(2, 60)): ("", 1, 1, True),
        (None, generate_text(1, 60)): ("", 1, 1, True),
    }
    docs = multiline_docs + EDGE_CASE_DOCUMENTS
    unchanged = {
        (doc_id, text): (text, 0 if text is None else text.count("\n") + 1, 0, False)
        for doc_id, text in docs
    }

    deduped_df = remove_repeated_lines(create_documents_df(spark, docs)).drop("removed")
    assert_same_rows(
        deduped_df, [(doc[0], *(unchanged | changed)[doc]) for doc in docs]
    )


def test_skips_only_blank_lines_regardless_of_leading_character(spark):
    blank_lines = ["", " ", "\t\r", " " * 30]
    prefixes = ["!", " ", "\t", "\r", "\x01", "\x0b", "\xa0", "é", "~"]
    nonblank_lines = [
        prefix + generate_text(seed, 12) for seed, prefix in enumerate(prefixes)
    ] + ["\x01" * 30]
    text = "\n".join(blank_lines + nonblank_lines)
    deduped_df = remove_repeated_lines(
        create_documents_df(spark, [(1, text), (2, text)])
    )
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [(1, text), (2, "\n".join(blank_lines))]
    )
