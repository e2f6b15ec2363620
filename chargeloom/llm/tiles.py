"""Link similar texts within tiles: small blocks of texts that are compared in a single task."""

from collections.abc import Iterator
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa

from chargeloom.llm.batches import (
    Ragged,
    ragged_arange,
    group_bounds,
    slice_by_size,
    rebatch_by_group,
)

_PAIR_BATCH_SIZE = 1 << 15

# Each round processes about this many times as many texts per tile as all earlier rounds combined.
_ROUND_GROWTH_FACTOR = 7


class Comparison(Protocol):
    """Pairwise similarity checks for the texts of one batch, addressed by index."""

    def plausible(self, left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs, using a vectorized filter with no false negatives."""

    def confirms(self, left: int, right: int) -> bool:
        """Return whether a candidate pair that passed ``plausible`` is actually similar."""


class Similarity(Protocol):
    """A text similarity criterion. ``batch_bytes`` is its preferred batch size."""

    batch_bytes: ClassVar[int]

    def among(self, texts: pa.Array) -> Comparison:
        """Build the ``Comparison`` for one batch."""

    def features(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's sorted, distinct feature hashes and how many a match may lack."""


def link_tiles(similarity: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator:
    """Yield edges between the labels of similar texts within each tile.

    Input rows have ``tile``, ``label``, ``text`` and ``size`` and are grouped by tile. Texts with
    the same label are known to be connected. Two texts are compared only while they are in
    different components, so n duplicates cost about n comparisons and the edges form a forest.
    """
    for batch in rebatch_by_group(batches, "tile", "size", similarity.batch_bytes):
        comparison = similarity.among(batch["text"])
        labels = batch["label"]
        components = np.unique(
            np.column_stack(labels.flatten()), axis=0, return_inverse=True
        )[1]
        edges = list(
            _spanning_edges(
                comparison, components, np.array(group_bounds(batch["tile"]))
            )
        )
        items, roots = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"item": labels.take(items), "root": labels.take(roots)})


def parity_sketches(hashes: Ragged, num_words: int) -> np.ndarray:
    """Build a sketch of ``num_words`` 64-bit words per text, in which each hash flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the symmetric
    difference of the texts' hashes.
    """
    sketches = np.zeros(len(hashes) * num_words, np.uint64)
    word_indices = (
        hashes.owners * num_words
        + (hashes.values >> np.uint64(48)).view(np.int64) % num_words
    )
    np.bitwise_xor.at(
        sketches, word_indices, np.uint64(1) << (hashes.values & np.uint64(63))
    )
    return sketches.reshape(-1, num_words)


def hamming_distance(
    sketches: np.ndarray, left: np.ndarray | int, right: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(sketches[right] ^ sketches[left]).sum(
        axis=1, dtype=np.int64
    )


def _spanning_edges(
    comparison: Comparison, components: np.ndarray, tile_bounds: np.ndarray
) -> Iterator:
    """Yield spanning forest edges via union-find; ``components`` holds each text's component id."""
    for left_indices, right_indices in _pairs_by_round(tile_bounds):
        is_disconnected = components[left_indices] != components[right_indices]
        if not is_disconnected.any():
            continue
        pairs = np.column_stack(
            (left_indices[is_disconnected], right_indices[is_disconnected])
        )
        pairs, parents = pairs[comparison.plausible(*pairs.T)], {}
        for (left, right), pair_components in zip(
            pairs.tolist(), components[pairs].tolist()
        ):
            left_root = _find_root(parents, pair_components[0])
            right_root = _find_root(parents, pair_components[1])
            if left_root != right_root and comparison.confirms(left, right):
                parents[right_root] = left_root
                yield right, left
        roots = np.arange(len(components))
        roots[list(parents)] = [_find_root(parents, component) for component in parents]
        components = roots[components]


def _pairs_by_round(tile_bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of each text with all later texts in its tile, batched across tiles.

    Early rounds process only a few texts per tile, since these may connect the whole tile and make
    the remaining comparisons unnecessary.
    """
    sizes = np.diff(tile_bounds)
    ranks = ragged_arange(sizes)
    pair_counts = np.repeat(sizes, sizes) - ranks - 1
    first_rank = 0
    while first_rank < pair_counts.max():
        last_rank = first_rank * (_ROUND_GROWTH_FACTOR + 1)
        round_indices = np.flatnonzero((first_rank <= ranks) & (ranks <= last_rank))
        for row_slice in slice_by_size(pair_counts[round_indices], _PAIR_BATCH_SIZE):
            counts = pair_counts[round_indices[row_slice]]
            left_indices = np.repeat(round_indices[row_slice], counts)
            yield left_indices, left_indices + 1 + ragged_arange(counts)
        first_rank = last_rank + 1


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parents[node]
    return node
