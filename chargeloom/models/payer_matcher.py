"""Match payer name spellings to standard payers with a model trained on manual reviews."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.dates import timestamp_literal
from chargeloom.functions.payer_names import normalize_name
from chargeloom.models.holdout import Evaluated, evaluated
from chargeloom.models.voting import classify, overlapping_matches
from chargeloom.payers.matching import distinct_spellings
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup

NGRAM_LENGTHS = (3, 4, 5)


def predict_payers(
    reviews: DataFrame, charges: DataFrame, cutoff: datetime
) -> Evaluated:
    """Return ``predicted_payer`` and ``confidence`` for every distinct payer name in either table.

    The model is trained on labelled reviews before ``cutoff`` and evaluated on later ones.
    Its features are character n-grams, which are robust to typos.
    """
    normalized_name = normalize_name("payer_name")
    labelled = reviews.where("reviewed_payer IS NOT NULL").withColumn(
        "text", normalized_name
    )
    is_training = F.col("reviewed_at") < timestamp_literal(cutoff)
    examples = (
        labelled.where(is_training)
        .groupBy("text", F.col("reviewed_payer").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    names = reviews.select("payer_name").union(charges.select("payer_name"))
    spellings = checkpoint(
        distinct_spellings(names).withColumn("text", normalized_name)
    )
    predicted = checkpoint_and_measure(classify(examples, spellings, _char_ngrams))

    metrics = join_lookup(labelled.where(~is_training), predicted, ["text"]).agg(
        F.count("*").alias("held_out_reviews"),
        F.avg(F.equal_null("label", "reviewed_payer").cast("int")).alias("accuracy"),
    )
    predictions = join_lookup(spellings, predicted, ["text"]).selectExpr(
        "payer_name", "label AS predicted_payer", "confidence"
    )
    return evaluated("Payer matcher", predictions, metrics.first().asDict())


def _char_ngrams(form: Column) -> Column:
    padded = F.concat(F.lit(" "), form, F.lit(" "))
    return overlapping_matches(padded, ["." * length for length in NGRAM_LENGTHS])
