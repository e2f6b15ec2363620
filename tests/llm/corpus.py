"""Synthetic test documents, including edge cases."""

import random

from chargeloom.session import create_local_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö xi yo zu".split()


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(seed, word_count):
    """Generate one line of ``word_count`` synthetic words, ending in a period."""
    return " ".join(words(random.Random(seed), word_count)).capitalize() + "."


def create_documents_df(spark, rows):
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n\x0b "),
    (9004, "One"),
    (9005, "ONE"),
    (9006, "日本語の文章です。 Ünïcödé 🙂 wide\x00nul <|endoftext|> it's  two,3.5\r\n"),
    (9007, "\n".join(generate_text(seed, 400) for seed in range(100, 200))),
    (9008, "x" * 70_000),
    (9009, "again " * 3000),
    (9010, generate_text(1, 60)),
    (9010, generate_text(1, 60)),
    (9010, generate_text(2, 60)),
    (9011, generate_text(2, 60)),
    (None, generate_text(1, 60)),
    (None, generate_text(3, 60)),
    (None, None),
]


def by_id(row):
    """Return a sort key that orders documents by ID, nulls last."""
    return row[0] is None, row[0] or 0
