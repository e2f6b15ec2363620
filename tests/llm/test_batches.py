"""Test the array helpers against pure Python equivalents on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeloom.llm.batches import SLICE_BYTES, rebatch_by_group
from chargeloom.llm.sieve import Sieve
from chargeloom.llm.words import Words, byte_classes, shingles

TEXTS = st.lists(st.text("ab \n\x00é🙂", max_size=30), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = Words.find(pa.array(["skipped", *texts])[1:], byte_classes(r"\S"))
    tokenized = [re.findall(r"\S+", text) for text in texts]
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in tokenized
        for i in range(len(tokens) - n + 1)
    ]
    hashes = shingles(words.hashes(), n).values.tolist()

    assert words.spelled(np.arange(len(words.ends))).to_pylist() == sum(tokenized, [])
    assert len(hashes) == len(ngrams)
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(1, 9))
def test_no_group_is_split_between_batches(keys, batch_size):
    table = pa.table({"key": sorted(keys), "size": [SLICE_BYTES // 3] * len(keys)})
    batches = rebatch_by_group(iter(table.to_batches(batch_size)), "key", "size")
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]

    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_sieve_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).withColumn("hash", F.xxhash64("id"))
    sieve = Sieve.of(df.where("id < 5000"), F.col("hash"), 5000)
    matched_ids = sorted(row.id for row in sieve.sift(df, F.col("hash")).collect())
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)

    assert matched_ids[:5000] == list(range(5000)) and len(matched_ids) < 5100
    assert sieve.in_tasks()(hashes).tolist() == matched_ids
