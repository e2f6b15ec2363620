"""A skew-resistant many-to-many join for generating pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.scaling.checkpoints import get_group_limit, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, spread


def generate_pairs_by_key(
    left_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Return (``key``, ``a``, ``b``) for every left and right ``member`` pair sharing a join key.

    A hot key's cross product is split into square tiles, each with a pair count near the group
    limit, and the tiles are distributed across all shuffle partitions.
    """
    tile_size = int(get_group_limit(left_df.sparkSession) ** 0.5)
    tile_keys = [key, "tile_row", "tile_column"]
    hot_keys = checkpoint_and_measure(
        left_df.select(key)
        .union(right_df.select(key))
        .groupBy(key)
        .agg(F.ceil(F.count("*") / (2 * tile_size)).cast("int").alias("strips"))
        .where("strips > 1")
    )
    num_buckets = F.coalesce("strips", F.lit(1))

    def assign_tiles(
        df: DataFrame, member_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        tiled_df = join_lookup(
            df.select(key, "member"), hot_keys, [key], "left"
        ).select(
            key,
            F.col("member").alias(member_col),
            F.pmod(F.hash("member"), num_buckets).alias(bucket_col),
            F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(replica_col),
        )
        return spread(tiled_df, *tile_keys)

    left_tiled_df = assign_tiles(left_df, "a", "tile_row", "tile_column")
    right_tiled_df = assign_tiles(right_df, "b", "tile_column", "tile_row")
    return left_tiled_df.join(right_tiled_df.hint("merge"), tile_keys).select(
        key, "a", "b"
    )
