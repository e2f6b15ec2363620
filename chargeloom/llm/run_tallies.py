"""Aggregate ``NgramCounts`` across the page groups of each host.

A host has about as many n-grams as words, so instead of one row per n-gram they are shuffled in
*shards*: sorted, compressed hash ranges. Larger hosts get more shards.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chargeloom.llm.batches import compress_bytes, decompressed
from chargeloom.llm.suffix_array import NgramCounts

SHARD_COLUMNS = "host STRING, group BIGINT, shard BIGINT, runs BINARY"

_SUMS_SCHEMA = pa.schema({"group": pa.int64(), "runs": pa.binary()})
_GROUPS_PER_SHARD = 4


def shard_ngram_counts(
    runs: NgramCounts, hash_bits: int, host: str, group: int, groups: int
) -> Iterator[dict]:
    """Range-partition one group's n-gram counts by hash into ``SHARD_COLUMNS`` rows.

    ``hash_bits`` is the bit width of the hashes in ``runs``.
    """
    order = np.argsort(runs.hashes)
    num_shards = -(-groups // _GROUPS_PER_SHARD)
    boundaries = np.arange(1, num_shards, dtype=np.uint64) * np.uint64(
        (2**hash_bits - 1) // num_shards
    )
    for shard, indices in enumerate(
        np.split(order, np.searchsorted(runs.hashes[order], boundaries))
    ):
        if len(indices) or not shard:
            packed = _serialize_counts(runs.hashes[indices], runs.counts[indices])
            yield {"host": host, "group": group, "shard": shard, "runs": packed}


def sum_ngram_counts(
    shards: DataFrame, repartition: Callable[..., DataFrame]
) -> DataFrame:
    """Return the host-wide counts of each ``group``'s n-grams, keeping only counts above 1."""
    by_shard = repartition(shards, "host", "shard").groupBy("host", "shard")
    return by_shard.applyInArrow(_sum_shard, "group BIGINT, runs BINARY")


def read_ngram_counts(rows: pa.Table) -> NgramCounts:
    """Deserialize and concatenate the n-gram counts in the ``runs`` column."""
    return _concat_counts(
        map(_deserialize_counts, rows["runs"].drop_null().to_pylist())
    )


def _sum_shard(rows: pa.Table) -> pa.Table:
    parts = list(map(_deserialize_counts, rows["runs"].to_pylist()))
    hashes, counts = _concat_counts(parts)
    ngram_ids = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(ngram_ids, counts).astype(np.int64)[ngram_ids]
    end_offsets = np.cumsum([len(part.hashes) for part in parts])
    output_rows = [
        {
            "group": group,
            "runs": _serialize_counts(
                part.hashes[host_counts > 1], host_counts[host_counts > 1]
            ),
        }
        for group, part, host_counts in zip(
            rows["group"].to_pylist(), parts, np.split(totals, end_offsets)
        )
        if np.any(host_counts > 1)
    ]
    return pa.Table.from_pylist(output_rows, _SUMS_SCHEMA)


def _concat_counts(parts: Iterable[NgramCounts]) -> NgramCounts:
    empty = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return NgramCounts(*map(np.concatenate, zip(empty, *parts)))


def _serialize_counts(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode the sorted hashes, then byte-shuffle and compress them with their counts."""
    pairs = np.column_stack(
        (np.diff(hashes, prepend=np.uint64(0)), counts.astype(np.uint64))
    )
    return compress_bytes(pairs.view(np.uint8).T.tobytes())


def _deserialize_counts(packed: bytes) -> NgramCounts:
    byte_planes = np.frombuffer(decompressed(packed), np.uint8).reshape(16, -1)
    deltas, counts = byte_planes.T.ravel().view(np.uint64).reshape(-1, 2).T
    return NgramCounts(np.cumsum(deltas), counts.astype(np.int64))
