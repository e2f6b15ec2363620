"""Connected components for graphs with unbounded node degree.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which flatten chains of any length in a logarithmic number of passes.
Each step is a pre-aggregated minimum and a join, so adjacency lists are never collected.
Between steps, each task runs union-find on its edges in chunks sized by the group limit, which
eliminates most passes.
"""

from collections.abc import Hashable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import (
    checkpoint,
    get_group_limit,
    checkpoint_and_measure,
)
from chargeloom.scaling.joins import join_lookup


def components_from_memberships(memberships_df: DataFrame) -> DataFrame:
    """Map each ``item`` to its ``root``, the minimum item connected by shared ``link`` values.

    Items that are their own root are omitted. Items sharing a link are connected to the link's
    minimum item rather than pairwise, so a link shared by n items produces O(n) edges.
    """
    link_roots = checkpoint_and_measure(
        memberships_df.groupBy("link")
        .agg(
            F.min("item").alias("root"),
            F.max("item").alias("last"),
            F.count("*").alias("count"),
        )
        .where("root < last")
        .drop("last")
    )
    joined_df = join_lookup(
        memberships_df, link_roots, ["link"], tallies=link_roots.frame
    )
    return connected_components(joined_df.where("item != root").select("item", "root"))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given (``item``, ``root``) edges, set each item's ``root`` to its component's minimum node.

    Items that are their own root are omitted.
    """
    limit = get_group_limit(edges_df.sparkSession)
    union_find = partial(_union_find_batches, limit)
    while True:
        distinct_edges = checkpoint_and_measure(edges_df.distinct())
        num_partitions = distinct_edges.rows // limit + 1
        edges_df = checkpoint(
            distinct_edges.frame.coalesce(num_partitions).mapInArrow(
                union_find, edges_df.schema
            )
        )
        if num_partitions == 1:
            return edges_df
        neighbours = checkpoint_and_measure(
            _min_neighbours(edges_df), unsettled=F.count_if(~F.col("settled"))
        )
        if not neighbours.metrics["unsettled"]:
            return edges_df
        large_star_df = join_lookup(
            edges_df, neighbours, ["root"], tallies=neighbours.frame
        )
        edges_df = _small_star(large_star_df.selectExpr("item", "least AS root"))


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node (as ``root``), the minimum of itself and its neighbours, and its degree.

    Edges point from the larger node to the smaller. The graph has converged to a set of stars
    once every node has either only incoming edges or exactly one edge.
    """
    return (
        edges_df.select("root", F.explode(F.array("item", "root")).alias("node"))
        .groupBy("node")
        .agg(F.min("root").alias("least"), F.count("*").alias("count"))
        .selectExpr(
            "node AS root", "least", "count", "count = 1 OR least = node AS settled"
        )
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each item and its other parents to the item's minimum parent."""
    min_parents = checkpoint_and_measure(
        edges_df.groupBy("item").agg(
            F.min("root").alias("least"), F.count("*").alias("count")
        )
    )
    joined_df = join_lookup(edges_df, min_parents, ["item"], tallies=min_parents.frame)
    return joined_df.selectExpr("IF(root = least, item, root) AS item", "least AS root")


def _union_find_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace edges with stars that connect the same nodes, flushing after ``limit`` nodes."""
    parents: dict = {}
    for batch in batches:
        for edge in zip(*map(_to_nodes, batch.columns)):
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= limit:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _to_nodes(column: pa.Array) -> list:
    """Convert an Arrow column to a list, with structs as tuples to match Spark's ordering."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_to_nodes, column.flatten())))
    return column.to_pylist()


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    items = list(parents)
    return pa.record_batch(
        [items, [_find_root(parents, item) for item in items]], schema=schema
    )


def _find_root(parents: dict, node: Hashable) -> Hashable:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
