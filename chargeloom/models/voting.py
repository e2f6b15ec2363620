"""A text classifier for thousands of labels, built from aggregations and one many-to-one join.

Each feature votes for its most frequent training label. The vote's weight rises steeply with that
label's smoothed share, so discriminative features dominate and generic ones contribute little. With
one vote per feature, the cost is linear in text length regardless of the number of labels.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.aggregates import max_by_weight
from chargeloom.scaling.checkpoints import checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, join_unique, spread

SMOOTHING = 0.5
SHARPNESS = 4

# Weights are scaled to integers so that sums, and therefore ties, do not depend on row order.
_WEIGHT_SCALE = 10**9


def classify(
    examples: DataFrame, texts: DataFrame, extract_features: Callable[[Column], Column]
) -> DataFrame:
    """Train on ``text``, ``label`` and ``weight``; return ``text``, ``label`` and ``confidence``.

    ``extract_features`` maps a text to an array of non-empty strings. Every text also gets an
    empty-string feature, so texts with no known features fall back to the most frequent label.
    Returns one row per distinct text in ``texts``; label and confidence are null only when
    ``examples`` is empty.
    """
    feature = F.explode(
        F.array_union(extract_features(F.col("text")), F.lit([""]))
    ).alias("feature")
    votes = checkpoint_and_measure(
        _learn_votes(spread(examples, "text").select(feature, "label", "weight"))
    )

    # Key on a hash to avoid repeating the full text for every exploded feature.
    distinct_texts = texts.select("text").distinct().withColumn("digest", F.md5("text"))
    partitioned_texts = spread(distinct_texts, "digest")
    predictions = (
        join_lookup(partitioned_texts.select("digest", feature), votes, ["feature"])
        .groupBy("digest", "label")
        .agg(F.sum("weight").alias("support"))
        .groupBy("digest")
        .agg(
            max_by_weight("label", "support").alias("label"),
            (F.max("support") / F.sum("support")).alias("confidence"),
        )
    )
    return join_unique(partitioned_texts, predictions, ["digest"], "left").drop(
        "digest"
    )


def overlapping_matches(text: Column, patterns: list[str]) -> Column:
    """Return all matches of ``patterns`` in ``text``, including overlapping ones."""
    matches = (
        F.regexp_extract_all(text, F.lit(f"(?=({pattern}))"), 1) for pattern in patterns
    )
    return F.concat(*matches)


def _learn_votes(occurrences: DataFrame) -> DataFrame:
    """Return the most frequent ``label`` and the vote ``weight`` for each ``feature``."""
    smoothed_share = F.max("seen") / (F.sum("seen") + SMOOTHING)
    return (
        occurrences.groupBy("feature", "label")
        .agg(F.sum("weight").alias("seen"))
        .groupBy("feature")
        .agg(
            max_by_weight("label", "seen").alias("label"),
            F.ceil(smoothed_share**SHARPNESS * _WEIGHT_SCALE).alias("weight"),
        )
    )
