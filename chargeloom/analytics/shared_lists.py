"""Detect files with near-duplicate negotiated price lists.

An all-pairs comparison would be quadratic, so candidates are narrowed in stages:

1. Files with identical price lists are deduplicated to one representative.
2. MinHash LSH selects candidate pairs whose signatures match in at least one band. A pair with
   Jaccard similarity s is selected with probability 1 - (1 - s^5)^16: 99.8% at 0.8, 4% at 0.3.
3. Each pair's similarity is estimated from bottom-k sketches, at a cost independent of list size.
   The result is exact for short lists; otherwise its standard error is below 0.023.
4. Exact similarity is computed only for pairs of long lists estimated just below the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeloom.analytics.amounts import filter_priced_rows
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.scaling.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup, join_unique
from chargeloom.scaling.pairing import generate_pairs_by_key

NUM_BANDS = 16
HASHES_PER_BAND = 5
SKETCH_SIZE = 640

# Nearly four standard errors of an estimate near 0.8.
ERROR_MARGIN = 0.06


def shared_price_lists(charges: DataFrame, min_overlap: float = 0.8) -> DataFrame:
    """Find file pairs with an approximate Jaccard similarity of at least ``min_overlap``.

    Files are compared on their sets of (code, payer, price).
    """
    entry_hash = F.xxhash64("code", "payer_name", "price").alias("entry")
    prices = filter_priced_rows(charges, "code", "payer_name")
    entries = checkpoint(prices.select("source_file", entry_hash).distinct())
    files = checkpoint(_compute_signatures(entries))
    lists = checkpoint(
        files.groupBy("list_id", "size", "bands").agg(
            F.min("source_file").alias("source_file")
        )
    )
    meets_threshold = F.col("overlap") >= min_overlap
    is_borderline = (
        ~meets_threshold
        & ~F.col("is_exact")
        & (F.col("overlap") > min_overlap - ERROR_MARGIN)
    )
    estimates, metrics = checkpoint_with_metrics(
        _estimate_overlap(
            checkpoint(_find_candidate_pairs(lists, min_overlap)), entries
        ),
        doubts=F.count_if(is_borderline),
    )
    overlaps = estimates.select("list_a", "list_b", "overlap")
    if metrics["doubts"]:
        overlaps = overlaps.union(
            _exact_overlaps(estimates.where(is_borderline), entries, files)
        )
    return _expand_to_file_pairs(overlaps.where(meets_threshold), files)


def _compute_signatures(entries: DataFrame) -> DataFrame:
    """Compute each file's list ``size``, LSH ``bands`` and 128-bit ``list_id`` fingerprint."""

    def hash_entry(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), "entry")

    def hash_band(band_index: int) -> Column:
        seeds = range(band_index * HASHES_PER_BAND, (band_index + 1) * HASHES_PER_BAND)
        return F.xxhash64(*(F.min(hash_entry(seed)) for seed in seeds))

    return entries.groupBy("source_file").agg(
        F.count("*").alias("size"),
        F.array(*map(hash_band, range(NUM_BANDS))).alias("bands"),
        F.concat_ws(
            "-", *(F.hex(F.bit_xor(hash_entry(seed))) for seed in (-1, -2))
        ).alias("list_id"),
    )


def _find_candidate_pairs(lists: DataFrame, min_overlap: float) -> DataFrame:
    """Return distinct list pairs that share a band and whose size ratio meets ``min_overlap``."""
    banded = lists.select(
        F.explode("bands").alias("band"), F.struct("*").alias("member")
    )
    return (
        generate_pairs_by_key(banded, banded, "band")
        .where("a.list_id < b.list_id")
        .where(
            F.least("a.size", "b.size") / F.greatest("a.size", "b.size") >= min_overlap
        )
        .where("band = array_min(array_intersect(a.bands, b.bands))")
        .selectExpr(
            "a.source_file",
            "b.source_file AS other_file",
            "a.list_id AS list_a",
            "b.list_id AS list_b",
            "a.size + b.size AS sizes",
        )
    )


def _estimate_overlap(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Add each pair's ``overlap``, estimated from bottom-k sketches, and an ``is_exact`` flag."""
    candidate_file = F.explode(F.array("source_file", "other_file")).alias(
        "source_file"
    )
    pair_counts = checkpoint(
        candidates.select(candidate_file).groupBy("source_file").count()
    )
    rank = F.row_number().over(Window.partitionBy("source_file").orderBy("entry"))
    bottom_k = entries.withColumn("rank", rank).where(F.col("rank") <= SKETCH_SIZE)
    sketches = bottom_k.groupBy("source_file").agg(
        F.collect_list("entry").alias("sketch")
    )
    candidate_sketches = checkpoint_and_measure(
        join_unique(sketches, pair_counts, ["source_file"], "left_semi")
    )
    for join_key, alias in (("source_file", "a"), ("other_file", "b")):
        lookup = candidate_sketches.narrowed(
            candidate_sketches.frame.toDF(join_key, alias)
        )
        candidates = join_lookup(
            candidates, lookup, [join_key], tallies=pair_counts.toDF(join_key, "count")
        )
    sample = F.slice(F.sort_array(F.array_union("a", "b")), 1, SKETCH_SIZE)
    intersection_size = F.size(F.array_intersect("sample", F.array_intersect("a", "b")))
    overlap_columns = {
        "overlap": intersection_size / F.size("sample"),
        "is_exact": F.size("sample") < SKETCH_SIZE,
    }
    return (
        with_columns_once(candidates, sample=sample)
        .withColumns(overlap_columns)
        .drop("a", "b", "sample")
    )


def _exact_overlaps(
    candidates: DataFrame, entries: DataFrame, files: DataFrame
) -> DataFrame:
    """Compute the exact Jaccard ``overlap`` of ``list_a`` and ``list_b`` by joining on entries."""
    entry_counts = files.selectExpr("source_file", "size AS count")
    left_entries = join_lookup(
        entries,
        checkpoint_and_measure(candidates),
        ["source_file"],
        tallies=entry_counts,
    )
    right_entries = entries.withColumnRenamed("source_file", "other_file")
    return (
        left_entries.join(right_entries.hint("merge"), ["other_file", "entry"])
        .groupBy("list_a", "list_b", "sizes")
        .count()
        .selectExpr("list_a", "list_b", "count / (sizes - count) AS overlap")
    )


def _expand_to_file_pairs(list_pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand list pairs to file pairs; files with identical lists have an overlap of 1.0."""
    duplicate_lists = files.groupBy("list_id").count().where("count > 1")
    matches = list_pairs.union(
        duplicate_lists.select("list_id", "list_id", F.lit(1.0))
    ).select(
        F.struct("list_a", "list_b", "overlap").alias("lists"),
        F.posexplode(F.array("list_a", "list_b")).alias("side", "list_id"),
    )
    members = files.select("list_id", F.struct("source_file", "size").alias("member"))
    matched_files = join_lookup(members, checkpoint_and_measure(matches), ["list_id"])
    file_a = F.least("a", "b")
    file_b = F.greatest("a", "b")
    return (
        generate_pairs_by_key(
            matched_files.where("side = 0"), matched_files.where("side = 1"), "lists"
        )
        .where("lists.list_a != lists.list_b OR a < b")
        .select(
            file_a["source_file"].alias("file_a"),
            file_b["source_file"].alias("file_b"),
            file_a["size"].alias("size_a"),
            file_b["size"].alias("size_b"),
            "lists.overlap",
        )
    )
