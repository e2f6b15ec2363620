"""Tests that approximate queries match exact results within their documented error bounds."""

import math
from collections import defaultdict
from itertools import combinations

import pytest

from chargeloom.analytics import shared_lists
from chargeloom.queries import prices
from tests.awkward_tables import START, write_tables
from tests.brute_force.base import table
from tests.brute_force.upkeep import filter_priced_rows
from tests.support import assert_same_rows


def find_similar_files(data_dir):
    price_lists = defaultdict(set)
    for row in filter_priced_rows(
        table(data_dir, "staged_charges"), "code", "payer_name"
    ):
        price_lists[row["source_file"]].add(
            (row["code"], row["payer_name"], row["price"])
        )
    for a, b in combinations(sorted(price_lists), 2):
        jaccard = len(price_lists[a] & price_lists[b]) / len(
            price_lists[a] | price_lists[b]
        )
        if jaccard >= 0.8:
            yield a, b, len(price_lists[a]), len(price_lists[b]), jaccard


def test_finds_all_duplicate_and_near_duplicate_pairs(spark, strain, tmp_path):
    codes_by_file = {
        **{f"copy {number}": range(40) for number in range(9)},
        **{f"near {number}": range(number % 3, 42) for number in range(6)},
        "half": range(20, 60),
    }
    rows = [
        {
            "source_file": name,
            "code": str(code),
            "payer_name": "Acme",
            "standard_charge_negotiated_dollar": "$5.00" if "1" in name else "5",
            "loaded_at": START,
        }
        for name, codes in codes_by_file.items()
        for code in codes
    ]
    data_dir = write_tables(tmp_path, staged_charges=rows)
    expected = list(find_similar_files(data_dir))

    assert len(expected) == math.comb(15, 2)
    assert_same_rows(prices.find_shared_price_lists(spark, data_dir), expected)


def make_overlapping_price_lists(spark, files, num_codes, step):
    """Generate ``num_codes`` consecutive codes per file, offset by ``step`` between files."""
    return spark.range(files * num_codes).selectExpr(
        f"string(id DIV {num_codes}) AS source_file",
        f"string(id % {num_codes} + id DIV {num_codes} * {step}) AS code",
        "'Acme' AS payer_name",
        "'5' AS standard_charge_negotiated_dollar",
    )


def test_pairs_many_near_duplicates_without_computing_exact_overlap(spark, monkeypatch):
    monkeypatch.delattr(shared_lists, "_exact_overlaps")
    pairs = shared_lists.shared_price_lists(
        make_overlapping_price_lists(spark, 200, 4000, 1)
    ).collect()

    assert len(pairs) == math.comb(200, 2)
    for pair in pairs:
        offset = abs(int(pair.file_a) - int(pair.file_b))
        assert pair.overlap == pytest.approx((4000 - offset) / (4000 + offset), abs=0.1)


def test_finds_large_price_lists_exactly_at_similarity_threshold(spark):
    pairs = shared_lists.shared_price_lists(
        make_overlapping_price_lists(spark, 30, 1800, 200)
    ).collect()
    assert (
        sorted(abs(int(pair.file_a) - int(pair.file_b)) for pair in pairs) == [1] * 29
    )
