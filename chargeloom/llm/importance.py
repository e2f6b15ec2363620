"""Quality selection by importance resampling (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).

Fits two bag-of-n-grams models: a target model on the target documents and a raw model on the whole
corpus. A document's importance weight is its likelihood ratio under the two. The Gumbel top-k trick
then samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.batches import Ragged, mix64, iter_text_slices, make_text_udf
from chargeloom.llm.rows import (
    document_key,
    named_struct,
    sanitize_text,
    with_struct_fields,
    join_document_results,
)
from chargeloom.llm.sampling import hash_sample
from chargeloom.llm.words import Words, byte_classes
from chargeloom.scaling.checkpoints import checkpoint

# Unigrams and bigrams use separate hash ranges, so the many bigrams cannot collide with rare words.
WORD_BUCKETS = 1 << 20
PAIR_BUCKETS = 1 << 16
_REPETITION_BUCKET = WORD_BUCKETS + PAIR_BUCKETS
TOTAL_BUCKETS = _REPETITION_BUCKET + 1
_REPETITION_TOKENS = 5

# A token is a run of letters and digits, or a run of punctuation. Case is preserved.
_TOKEN_BYTES = byte_classes(r"[0-9A-Za-z\x80-\xFF]", r"[!-~]")

# The target model differs from the raw model only where a count's absolute z-score exceeds this.
_SIGNIFICANCE_THRESHOLD = 3.0

# Up to about this many features, log ratio differences between similar texts are mostly noise and
# scale with the square root of length. Beyond it, topic dominates and they scale linearly.
_TOPIC_FEATURES = 2000
_MIN_MARGIN = 1e-3

_UNIFORM_BITS = 52

_NUM_QUANTILE_BINS = 128
_QUANTILE_PROBABILITIES = np.linspace(0, 1, _NUM_QUANTILE_BINS + 1).tolist()


@dataclass(frozen=True)
class SelectionConfig:
    """Sample size and calibration settings for importance resampling.

    If ``size`` is set, exactly that many documents are sampled, or all if there are fewer.
    Otherwise, k is the number of documents with a weight above 1. Weights are calibrated so that a
    ``target_recall`` fraction of the held-out targets exceeds 1. At most ``max_targets`` target
    documents are used, sampled by hash; one in ``held_out_every`` is held out for calibration.
    """

    size: int | None = None
    target_recall: float = 0.998
    max_targets: int = 500_000
    held_out_every: int = 4
    temperature: float = 0.1
    seed: int = 0


def select_by_importance(
    docs: DataFrame, targets: DataFrame, config: SelectionConfig = SelectionConfig()
) -> DataFrame:
    """Sample documents that resemble those whose ``doc_id`` is in ``targets``.

    Adds ``n_features``, ``log_weight``, ``sampling_key`` (the log weight divided by the temperature,
    plus Gumbel noise that depends only on the document and the seed) and ``kept`` (whether the key
    is in the top k; the noise breaks ties). The raw model is fitted on every row.

    A text that is null or has no tokens gets a log weight of 0 and a null key, and is not kept. Null
    and duplicate target ids are ignored. If there are no targets, all weights are 1 and, unless a
    size is given, all documents with tokens are kept.
    """
    sample_hash = F.xxhash64("doc_id", F.lit(config.seed))
    sampled_targets = hash_sample(
        targets.select("doc_id").dropna(), sample_hash, config.max_targets
    )
    target_splits = checkpoint(
        sampled_targets.withColumn("held_out", sample_hash % config.held_out_every == 0)
    )
    texts = docs.select(
        "doc_id", document_key().alias("document"), sanitize_text().alias("text")
    )
    texts = texts.join(F.broadcast(target_splits), "doc_id", "left").drop("doc_id")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(*_count_features(texts))
    )

    def score_batch(batch: pa.Array) -> tuple:
        buckets = features(batch)
        return buckets.sizes, buckets.sums(broadcast_ratios.value[buckets.values])

    score_udf = make_text_udf(score_batch, "n_features BIGINT, log_ratio DOUBLE")
    scored_df = checkpoint(
        with_struct_fields(texts, score_udf("text")).drop("text").distinct()
    )
    log_weight = F.col("log_ratio") + _length_log_ratio(scored_df, config.target_recall)
    selection_df = _gumbel_top_k(scored_df.withColumn("log_weight", log_weight), config)
    columns = ("n_features", "log_weight", "sampling_key", "kept")
    return join_document_results(
        docs,
        selection_df,
        lambda row: named_struct(**{name: row[name] for name in columns}),
    )


def features(texts: pa.Array) -> Ragged:
    """Hash each token into two buckets: its unigram, and its bigram with the preceding token.

    From a token's fifth consecutive occurrence, its bigram maps to a bucket shared by all tokens,
    so the models learn repetition as a feature regardless of which token repeats.
    """
    tokens = Words.find(texts, _TOKEN_BYTES).hashes()
    start_offsets = tokens.bounds[:-1][tokens.sizes > 0]
    previous = np.roll(tokens.values, 1)
    previous[start_offsets] = 0
    is_repeat = tokens.values == previous
    bigrams = (
        WORD_BUCKETS
        + ((mix64(previous) + tokens.values) >> np.uint64(32)) % PAIR_BUCKETS
    )
    is_long_run = np.all(
        [np.roll(is_repeat, lag) for lag in range(_REPETITION_TOKENS - 1)], axis=0
    )
    bigrams[is_long_run] = _REPETITION_BUCKET
    buckets = np.column_stack((tokens.values % WORD_BUCKETS, bigrams)).astype(np.int32)
    return Ragged(buckets.ravel(), 2 * tokens.bounds)


def log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log probability ratio between the target model and the raw model.

    The target set is small, so the target model backs off to the raw model wherever the difference
    is not statistically significant. The baseline count ratio excludes buckets that are strongly
    underrepresented in the targets, which would bias it downwards.
    """
    if not target_counts.any():
        return np.zeros(len(raw_counts))
    is_baseline = np.ones(len(raw_counts), bool)
    for _ in range(3):
        expected = raw_counts * (
            target_counts[is_baseline].sum() / raw_counts[is_baseline].sum()
        )
        z_scores = 2 * (np.sqrt(target_counts + 3 / 8) - np.sqrt(expected + 3 / 8))
        is_baseline = (z_scores > -_SIGNIFICANCE_THRESHOLD) | (
            2 * target_counts > expected
        )
    smoothed = (
        np.where(np.abs(z_scores) > _SIGNIFICANCE_THRESHOLD, target_counts, expected)
        + 0.5
    )
    return np.log(smoothed / smoothed.sum()) - np.log(
        (expected + 0.5) / (expected + 0.5).sum()
    )


def kth_largest(df: DataFrame, k: int) -> float:
    """Return the exact k-th largest ``value``, or the minimum if there are fewer than k values.

    To avoid a global sort, each pass bins the values by approximate quantiles, counts each bin, and
    narrows the search to the bin that contains the k-th value.
    """
    while k > 0 and (
        quantiles := df.approxQuantile(
            "value", _QUANTILE_PROBABILITIES, 1 / _NUM_QUANTILE_BINS
        )
    ):
        bin_index = F.size(
            F.filter(
                F.lit(sorted(set(quantiles))),
                lambda quantile: quantile > F.col("value"),
            )
        )
        bins = df.groupBy(bin_index.alias("part"))
        bin_stats = bins.agg(F.count("*"), F.min("value"), F.max("value"))
        for _, count, bin_min, bin_max in sorted(bin_stats.collect()):
            if k < count and bin_min < bin_max:
                df = df.where(F.col("value").between(bin_min, bin_max))
                break
            k -= count
            if k <= 0:
                return bin_min
        else:
            return bin_min
    return np.inf


def _count_features(texts: DataFrame) -> np.ndarray:
    """Return per-bucket document frequencies for the whole corpus and for the training targets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, TOTAL_BUCKETS), np.int64)
        for chunk in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            buckets = features(chunk["text"]).distinct()
            is_training_target = chunk["teaches"].to_numpy(zero_copy_only=False)
            np.add.at(raw_counts, buckets.values, 1)
            np.add.at(
                target_counts,
                buckets.values[np.repeat(is_training_target, buckets.sizes)],
                1,
            )
        seen = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {"bucket": seen, "raw": raw_counts[seen], "target": target_counts[seen]}
        )

    totals = (
        texts.select("text", F.col("held_out").eqNullSafe(False).alias("teaches"))
        .mapInArrow(count_partition, "bucket BIGINT, raw BIGINT, target BIGINT")
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    counts = np.zeros((2, TOTAL_BUCKETS), np.int64)
    counts[:, totals[0].to_numpy()] = totals[1].to_numpy(), totals[2].to_numpy()
    return counts


def _length_log_ratio(scored_df: DataFrame, recall: float) -> Column:
    """Return the log ratio of the two models' probabilities for a text's length.

    This term corrects for length bias in the weights. It is calibrated so that a ``recall``
    fraction of the held-out targets has a weight above 1. Tail estimates from small samples are
    unreliable, so their margin is widened by up to a factor of two.
    """
    size = F.col("n_features").cast("double")
    spread = F.sqrt(size * (size + _TOPIC_FEATURES))
    holdout = (
        scored_df.where("held_out AND n_features > 0")
        .groupBy("document.doc_id")
        .agg(
            F.min(
                F.struct("log_ratio", size.alias("size"), spread.alias("spread"))
            ).alias("one")
        )
        .select("one.*")
        .toArrow()
    )
    if not holdout.num_rows:
        return F.lit(0)
    ratios, sizes, spreads = (column.to_numpy() for column in holdout.columns)
    median_per_feature = np.median(ratios / sizes)
    residual_quantile = np.quantile(
        (median_per_feature * sizes - ratios) / spreads, recall
    )
    margin = max(residual_quantile, _MIN_MARGIN) * max(
        1, 2 - len(ratios) * (1 - recall)
    )
    return float(margin) * spread - float(median_per_feature) * size


def _gumbel_top_k(weighted_df: DataFrame, config: SelectionConfig) -> DataFrame:
    sampling_key = F.col("log_weight") / config.temperature + _gumbel_noise(config.seed)
    keyed_df = weighted_df.withColumn(
        "sampling_key", F.when(F.col("n_features") > 0, sampling_key)
    )
    candidates = keyed_df.where("n_features > 0")
    sample_size = (
        candidates.where("log_weight >= 0").count()
        if config.size is None
        else config.size
    )
    cutoff = kth_largest(candidates.selectExpr("sampling_key AS value"), sample_size)
    return keyed_df.withColumn(
        "kept", F.coalesce(F.col("sampling_key") >= cutoff, F.lit(False))
    )


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64("document", F.lit(seed)), 64 - _UNIFORM_BITS)
    return -F.log(-F.log((bits + 0.5) / 2**_UNIFORM_BITS))
