"""Cluster similar texts that share a blocking key, without materializing the candidate pairs.

Exact duplicates collapse into one *member*, identified by content hash. Members that share a key form
a bucket (the ``cell`` column), identified by one of them, its *pivot*. The many keys shared by near
duplicates therefore reduce to a few buckets. A bucket's texts are co-located in a *tile* of bounded
size, where matches are verified and merged with union-find.

An oversized bucket is split into several tiles with the pivot replicated to each, which connects a
large cluster of near duplicates in linear time. Only the *non-core* members, those still outside the
bucket's largest component, are then compared with all its other members, again in tiles.

Unrelated texts that share a passage produce many non-core members. Such members are first rekeyed by
their rarest features, and only those that still fall in oversized buckets need the full comparison.
None of these steps loses a link between texts that share a key.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.rare_features import with_rarest_features
from chargeloom.llm.sieve import Sieve
from chargeloom.llm.tiles import Similarity, link_tiles
from chargeloom.scaling.checkpoints import Measured, checkpoint, checkpoint_and_measure
from chargeloom.scaling.components import connected_components
from chargeloom.scaling.joins import join_lookup, join_unique, spread

# Target number of texts per block; fewer if they are larger than _TYPICAL_TEXT_BYTES. A tile
# holds one or two blocks.
TEXTS_PER_BLOCK_SETTING = "spark.chargeloom.textsPerBlock"
_DEFAULT_TEXTS_PER_BLOCK = 1000
_TYPICAL_TEXT_BYTES = 2048

# Above this threshold, rekeying members is cheaper than replicating each to every non-core block.
_NON_CORE_BLOCK_THRESHOLD = 8


def content_hash(text: Column) -> Column:
    """Return a 128-bit hash of ``text``, used to identify exact duplicates."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def find_duplicates(
    keyed: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    occurrences: DataFrame | None = None,
    rekey_threshold: int = _NON_CORE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the ``place`` of each exact or near duplicate, with its cluster's ``first`` occurrence.

    ``keyed`` is a materialized DataFrame with one row per occurrence of a text: its sortable position
    (``place``), its content hash (``member``), its ``size`` in bytes and its blocking ``keys``, which
    are 64-bit hashes. ``texts`` maps each ``member`` to its ``text`` and may contain duplicate rows.
    A cluster is a connected component of the pairs that share a key and pass the ``similarity`` check.

    If ``occurrences`` is given, it must be a materialized DataFrame with every ``place`` and
    ``member``, and ``keyed`` only needs the members that have keys. Rekeying is triggered when a
    bucket's non-core members fill more than ``rekey_threshold`` blocks.
    """
    occurrences = keyed if occurrences is None else occurrences
    components = _find_similarity_components(
        _build_buckets(keyed), texts, similarity, rekey_threshold
    )
    exact_duplicates = occurrences.groupBy("member").count().where("count > 1")
    near_duplicates = components.select(
        F.explode(F.array("item", "root")).alias("member"), "root"
    )
    clusters = checkpoint_and_measure(
        exact_duplicates.unionByName(near_duplicates, allowMissingColumns=True)
        .groupBy("member")
        .agg(
            F.coalesce(F.max("root"), "member").alias("root"),
            F.max("count").alias("count"),
        )
        .fillna({"count": 1})
    )
    candidates = _prefilter_by_hash(
        occurrences.select("place", "member"), clusters, F.col("member.high")
    )
    positions = checkpoint(
        join_lookup(candidates, clusters, ["member"], tallies=clusters.frame).select(
            "root", "place"
        )
    )
    first_positions = checkpoint_and_measure(
        positions.groupBy("root").agg(
            F.min("place").alias("first"), F.count("*").alias("count")
        )
    )
    with_first = join_lookup(
        positions, first_positions, ["root"], tallies=first_positions.frame
    )
    return with_first.where("place != first").select("place", "first")


def _build_buckets(keyed: DataFrame) -> Measured:
    """Return one row per bucket (``cell``) and ``member``, with the member's ``share`` of a block."""
    entries = keyed.select("member", "size", F.explode("keys").alias("key"))
    shared_keys = checkpoint_and_measure(
        entries.groupBy("key")
        .agg(
            F.min("member.high").alias("cell"),
            F.max("member.high").alias("last"),
            F.count("*").alias("count"),
        )
        .where("cell < last")
        .drop("last")
    )
    block_size = int(
        keyed.sparkSession.conf.get(
            TEXTS_PER_BLOCK_SETTING, str(_DEFAULT_TEXTS_PER_BLOCK)
        )
    )
    block_fraction = (
        F.greatest(F.col("size") / _TYPICAL_TEXT_BYTES, F.lit(1)) / block_size
    )
    candidates = _prefilter_by_hash(entries, shared_keys, F.col("key"))
    bucketed = join_lookup(candidates, shared_keys, ["key"], tallies=shared_keys.frame)
    return checkpoint_and_measure(
        bucketed.select("cell", "member", block_fraction.alias("share")).distinct()
    )


def _find_similarity_components(
    cells: Measured, texts: DataFrame, similarity: Similarity, rekey_threshold: int
) -> DataFrame:
    """Return the connected components of the similarity graph as ``item`` and ``root`` columns."""
    candidates = checkpoint_and_measure(
        _prefilter_by_hash(texts, cells, F.col("member.high")).distinct()
    ).frame
    find_edges = partial(_find_tile_edges, candidates, similarity)
    buckets, has_oversized = _with_block_counts(cells)
    components = connected_components(find_edges(_build_pivot_tiles(buckets)))
    if not has_oversized:
        return components

    labels = components.selectExpr("item AS member", "root AS label")
    labeled = join_unique(buckets.where("blocks > 1"), labels, ["member"], "left")
    unresolved = _find_unresolved_buckets(
        labeled.withColumn("label", F.coalesce("label", "member"))
    )
    if not unresolved.rows:
        return components
    if unresolved.metrics["stray_blocks"] > rekey_threshold:
        unresolved_texts = join_unique(
            candidates, unresolved.frame.select("member"), ["member"], "left_semi"
        )
        rekeyed = with_rarest_features(unresolved_texts, similarity).withColumn(
            "size", F.octet_length("text")
        )
        refined_buckets, _ = _with_block_counts(
            _build_buckets(checkpoint(rekeyed.drop("text")))
        )
        components = components.union(
            find_edges(_build_pivot_tiles(refined_buckets.where("blocks = 1")))
        )
        skewed_members = refined_buckets.where("blocks > 1").select("member").distinct()
        unresolved = _find_unresolved_buckets(
            join_unique(unresolved.frame, skewed_members, ["member"], "left_semi")
        )
    return connected_components(
        components.union(find_edges(_stray_tiles(unresolved.frame)))
    )


def _find_tile_edges(
    texts: DataFrame, similarity: Similarity, tiles: DataFrame
) -> DataFrame:
    rows = texts.join(tiles.hint("shuffle_hash"), "member")
    # A component's spanning edges depend on row order, so sort to keep task retries deterministic.
    sorted_rows = spread(rows, "tile").sortWithinPartitions("tile", "member")
    with_size = sorted_rows.select(
        "tile", "label", "text", F.octet_length("text").alias("size")
    )
    label_type = tiles.schema["label"].dataType.simpleString()
    return with_size.mapInArrow(
        partial(link_tiles, similarity), f"item {label_type}, root {label_type}"
    )


def _with_block_counts(cells: Measured) -> tuple[DataFrame, bool]:
    """Return the rows with their bucket's number of ``blocks``, and whether any bucket is oversized."""
    oversized = checkpoint_and_measure(
        cells.frame.groupBy("cell")
        .agg(F.ceil(F.sum("share")).alias("blocks"), F.count("*").alias("count"))
        .where("blocks > 1")
    )
    with_counts = join_lookup(
        cells.frame, oversized, ["cell"], "left", tallies=oversized.frame
    )
    return with_counts.fillna({"blocks": 1}), oversized.rows > 0


def _build_pivot_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each bucket's members into its ``blocks``, replicating the pivot to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    assigned_block = F.array(F.pmod("member.low", "blocks"))
    blocks = F.when(F.col("member.high") == F.col("cell"), all_blocks).otherwise(
        assigned_block
    )
    return cells.withColumn("block", F.explode(blocks)).select(
        F.xxhash64("cell", "block").alias("tile"),
        "member",
        F.col("member").alias("label"),
    )


def _find_unresolved_buckets(labeled: DataFrame) -> Measured:
    """Return the members of buckets with multiple components, marking the largest as the ``core``."""
    members = checkpoint_and_measure(
        labeled.select("cell", "member", "share", "label")
    ).frame
    bucket_stats = checkpoint_and_measure(
        members.groupBy("cell", "label")
        .agg(F.sum("share").alias("share"), F.count("*").alias("count"))
        .groupBy("cell")
        .agg(
            F.max_by("label", "share").alias("core"),
            F.ceil(F.max("share")).alias("core_blocks"),
            F.ceil(F.sum("share") - F.max("share")).alias("stray_blocks"),
            F.sum("count").alias("count"),
        )
        .where("stray_blocks > 0")
    )
    with_stats = join_lookup(
        members, bucket_stats, ["cell"], tallies=bucket_stats.frame
    )
    return checkpoint_and_measure(with_stats, stray_blocks=F.max("stray_blocks"))


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block in its bucket. Non-core blocks are numbered first."""
    return members.selectExpr(
        "*",
        """IF(label = core, stray_blocks + pmod(member.low, core_blocks),
              pmod(member.low, stray_blocks)) AS block""",
        "explode(sequence(0, stray_blocks + IF(label = core, 0, core_blocks) - 1)) AS partner",
    ).selectExpr(
        "xxhash64(cell, least(block, partner), greatest(block, partner)) AS tile",
        "member",
        "label",
    )


def _prefilter_by_hash(
    rows: DataFrame, lookup: Measured, hash_col: Column
) -> DataFrame:
    return Sieve.of(lookup.frame, hash_col, lookup.rows).sift(rows, hash_col)
