"""Tests that the data skew helpers return exact results and balance rows across partitions."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.components import components_from_memberships
from chargeloom.scaling.joins import join_lookup, spread
from chargeloom.scaling.numbering import running_total
from chargeloom.scaling.pairing import generate_pairs_by_key
from chargeloom.scaling.quantiles import (
    aggregate_with_median,
    rank_value_counts,
    tallied_quantile,
)
from tests.brute_force.payers import connected_components
from tests.support import assert_same_rows, collect_rows, settings

pytestmark = pytest.mark.usefixtures("strain")


def max_partition_fraction(df):
    sizes = Counter(row[0] for row in df.selectExpr("spark_partition_id()").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize(
    "size_bytes, partitions", [(0, 8), (3 << 20, 8), ((20 << 20) + 1, 21)]
)
def test_spread_scales_partition_count_with_data_size(spark, size_bytes, partitions):
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        repartitioned_df = spread(spark.range(1000), "id", size_bytes=size_bytes)
        assert (
            repartitioned_df.selectExpr("spark_partition_id()").distinct().count()
            == partitions
        )


def test_only_tables_within_threshold_are_broadcastable(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert checkpoint_and_measure(
            spark.range(10).selectExpr("repeat('x', 100) AS text")
        ).fits_broadcast
        assert not checkpoint_and_measure(
            spark.range(10).selectExpr("array(repeat('x', 2000))")
        ).fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "IF(id % 2 = 0, 0, nullif(id % 700, 5)) AS key", "id"
    )
    lookup_df = spark.range(500).selectExpr("id % 400 AS key", "id AS fact")
    joined_df = join_lookup(skewed_df, checkpoint_and_measure(lookup_df), ["key"], how)

    assert_same_rows(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    assert max_partition_fraction(joined_df) < 0.35


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(3000, numPartitions=8).selectExpr("7 AS key")
    lookup_df = spark.range(10).selectExpr("int(id) AS key", "id AS fact")
    assert (
        max_partition_fraction(
            join_lookup(
                checkpoint(duplicates_df), checkpoint_and_measure(lookup_df), ["key"]
            )
        )
        < 0.5
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    groups = {"hot": range(0, 900, 3), "few": range(4), "one": [7]}
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(
        random.Random(1).sample(rows, len(rows)), "key STRING, value INT"
    )
    totals_df = running_total(df, ["key"], ["value"], F.col("value"), "total")

    assert_same_rows(
        totals_df,
        [
            (key, value, total)
            for key, values in groups.items()
            for value, total in zip(values, accumulate(values))
        ],
    )
    assert max_partition_fraction(totals_df) < 0.6


def test_quantiles_are_exact_for_small_and_large_groups(spark):
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 8) for _ in range(1000)],
        "close": [1 + number * 2**-52 for number in range(50)] + [1e12],
        "equal": [3.0] * 40,
        "two values": [-1.0, 2.0] * 20,
        "small": [5.0, 1.0, 2.0, 9.0],
        "single": [4.0],
    }
    probabilities = [0.0, 0.25, 0.5, 1.0]
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key STRING, value DOUBLE")

    assert_same_rows(
        aggregate_with_median(df, ["key"], F.col("value"), F.count("*")),
        [
            (key, len(values), float(np.median(values)))
            for key, values in groups.items()
        ],
    )
    sizes_df = df.groupBy("key").agg(F.count("*").alias("group_size"))
    ranked_df = rank_value_counts(
        df.groupBy("key", "value").count().join(sizes_df, "key"), ["key"]
    )
    assert_same_rows(
        ranked_df.groupBy("key").agg(*map(tallied_quantile, probabilities)),
        [
            (key, *np.quantile(values, probabilities).tolist())
            for key, values in groups.items()
        ],
    )


def test_finds_connected_components_in_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    memberships = [
        *(
            (item, f"chain {index + offset}")
            for index, item in enumerate(chain)
            for offset in (0, 1)
        ),
        *((item, "hub") for item in range(200, 400)),
        *(
            (rng.randrange(500, 700), f"tangle {rng.randrange(200)}")
            for _ in range(250)
        ),
    ]
    links = defaultdict(set)
    for item, link in memberships:
        links[item].add(link)
    components = connected_components(
        links, lambda left, right: links[left] & links[right]
    )

    assert_same_rows(
        components_from_memberships(
            spark.createDataFrame(memberships, "item INT, link STRING")
        ),
        [
            (item, min(component))
            for item, component in components.items()
            if item != min(component)
        ],
    )


def test_skewed_key_pairs_are_complete_and_balanced_across_partitions(spark):
    left_df = spark.range(40).selectExpr("IF(id < 36, 0, id) AS key", "id AS member")
    right_df = spark.range(38).selectExpr("IF(id < 30, 0, id) AS key", "id AS member")
    pairs_df = generate_pairs_by_key(left_df, right_df, "key")

    assert_same_rows(
        pairs_df,
        collect_rows(
            left_df.join(right_df.withColumnRenamed("member", "other"), "key")
        ),
    )
    assert max_partition_fraction(pairs_df) < 0.3
