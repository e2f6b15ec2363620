"""Predict billing codes from service descriptions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.aggregates import max_by_weight
from chargeloom.models.holdout import Evaluated, evaluated, mark_training_files
from chargeloom.models.voting import classify, overlapping_matches
from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique

MAX_PHRASE_WORDS = 4

# Billing systems truncate long words and drop short ones, so features are extracted from both the
# full words and a version abbreviated in the same way.
_WORD = r"([\p{L}\p{N}]++)"
_WORD_PREFIX = r"([\p{L}\p{N}]{3,6}+)[\p{L}\p{N}]*+"


def suggest_codes(charges: DataFrame, cutoff: datetime) -> Evaluated:
    """Predict a ``suggested_code`` for each description that appears uncoded or in a newer file.

    The model is trained on coded rows from files first loaded before ``cutoff``. It is evaluated on
    (description, code) pairs from newer files, limited to codes seen in training.
    """
    is_example = (F.col("is_training") & F.isnotnull("code")).alias("is_example")
    pairs = checkpoint(
        mark_training_files(charges, cutoff)
        .where("description IS NOT NULL")
        .groupBy("description", "code", is_example)
        .count()
        .withColumn("text", F.lower("description"))
    )
    examples = pairs.where("is_example").selectExpr(
        "text", "code AS label", "1 AS weight"
    )
    to_predict = pairs.where("NOT is_example")
    predicted = checkpoint_and_measure(_predict(examples, to_predict))
    known_codes = checkpoint_and_measure(
        examples.selectExpr("label AS code", "true AS is_known").distinct()
    )

    scored = join_lookup(
        join_lookup(to_predict, predicted, ["text"]), known_codes, ["code"], "left"
    )
    suggestions, metrics = checkpoint_with_metrics(
        scored.groupBy("description", "label").agg(
            F.sum(F.when(F.isnull("code"), F.col("count")).otherwise(0)).alias(
                "uncoded_rows"
            ),
            F.count("is_known").alias("checked"),
            F.count_if(F.col("code") == F.col("label")).alias("hits"),
        ),
        held_out_pairs=F.coalesce(F.sum("checked"), F.lit(0)),
        accuracy=F.try_divide(F.sum("hits"), F.sum("checked")),
    )
    predictions = suggestions.selectExpr(
        "description", "uncoded_rows", "label AS suggested_code"
    )
    return evaluated("Code suggester", predictions, metrics)


def _predict(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Assign each text its most frequent exact-match ``label``, falling back to the classifier."""
    counts_by_text = examples.groupBy("text", "label").count().groupBy("text")
    exact_matches = counts_by_text.agg(
        max_by_weight("label", "count").alias("recalled")
    )
    candidates = join_unique(
        classify(examples, texts, _word_ngrams), exact_matches, ["text"], "left"
    )
    return candidates.select("text", F.coalesce("recalled", "label").alias("label"))


def _word_ngrams(text: Column) -> Column:
    """Return all n-grams of 1 to ``MAX_PHRASE_WORDS`` words, for both full and truncated words."""
    patterns = [" [^ ]++" * size for size in range(1, MAX_PHRASE_WORDS + 1)]
    tokenizations = (
        F.regexp_extract_all(text, F.lit(regex), 1) for regex in (_WORD, _WORD_PREFIX)
    )
    variants = (
        F.concat(F.lit(" "), F.concat_ws(" ", words)) for words in tokenizations
    )
    return F.concat(*(overlapping_matches(variant, patterns) for variant in variants))
