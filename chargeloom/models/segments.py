"""Cluster hospital files by pricing style."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import with_valid_amounts
from chargeloom.functions.amounts import to_units
from chargeloom.scaling.checkpoints import checkpoint_and_measure
from chargeloom.scaling.joins import join_unique, force_repartition
from chargeloom.scaling.quantiles import aggregate_with_median
from chargeloom.session import run_concurrently

STYLE_FEATURES = ("price_ratio", "cash_ratio", "percentage_share")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100


def pricing_styles(charges: DataFrame) -> DataFrame:
    """Compute each file's median price-to-list and cash-to-list ratios and share of percentage rates.

    Files missing either ratio are excluded.
    """
    amount_cols = ["price", "cash"]
    amounts = (
        with_valid_amounts(charges, *amount_cols, "gross")
        .unpivot(["source_file", "gross"], amount_cols, "kind", "amount")
        .dropna()
    )
    ratio = to_units(F.col("amount")) / to_units(F.col("gross"))
    ratios = (
        aggregate_with_median(amounts, ["source_file", "kind"], ratio)
        .groupBy("source_file")
        .pivot("kind", amount_cols)
        .max("median")
    )
    shares = (
        with_valid_amounts(charges, "percentage")
        .groupBy("source_file")
        .agg(F.count("percentage") / F.count("*"))
    )
    styles = join_unique(ratios.dropna(), shares, ["source_file"])
    return styles.toDF("source_file", *STYLE_FEATURES)


def segment_files(charges: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return ``pricing_styles`` with a k-means ``segment``, numbered from 1 by ascending price ratio.

    Rows are partitioned and sorted first so that centroid initialization is reproducible.
    """
    ordered = force_repartition(
        pricing_styles(charges), "source_file"
    ).sortWithinPartitions("source_file")
    styles = checkpoint_and_measure(ordered)
    if not styles.rows:
        return styles.frame.withColumn("segment", F.lit(1))

    features = VectorAssembler(
        inputCols=STYLE_FEATURES, outputCol="features"
    ).transform(styles.frame)
    estimators = (
        KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS) for seed in SEEDS
    )
    models = run_concurrently(
        charges.sparkSession, [partial(kmeans.fit, features) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit(
        [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    )
    segment = F.get(segment_ids, "prediction").alias("segment")
    return best_model.transform(features).select(*styles.frame.columns, segment)
