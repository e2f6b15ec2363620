"""Find substrings shared between sequences, using a suffix array of their concatenation."""

from typing import NamedTuple

import numpy as np

from chargeloom.llm.batches import GOLDEN_GAMMA, Ragged, ragged_arange, mix64


class NgramCounts(NamedTuple):
    """Distinct n-gram ``hashes`` for a fixed n, and the number of sequences containing each."""

    hashes: np.ndarray
    counts: np.ndarray


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start offsets, sorted by their first ``depth`` tokens and then by offset.

    Also returns a mask of the sorted suffixes that differ from their predecessor within ``depth``
    tokens. Uses prefix doubling (Manber and Myers, 1993), which takes O(log ``depth``) passes
    however repetitive the tokens are.
    """
    ranks = np.unique(tokens, return_inverse=True)[1] + 1
    if depth <= 1:
        return _stable_argsort(ranks)
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(tokens) + 1)
        keys[:-step] += ranks[step:]
        order, differs = _stable_argsort(keys)
        prefix_length += step
        if prefix_length == depth:
            return order, differs
        ranks[order] = np.cumsum(differs)


def count_ngrams(sequences: Ragged, n: int) -> NgramCounts:
    """Count the sequences containing each n-gram. Counts are additive across sets of sequences."""
    # A unique separator after each sequence prevents matches across sequence boundaries.
    separators = np.arange(len(sequences))
    tokens = np.insert(sequences.values, sequences.bounds[1:], separators)
    order, is_new_ngram = suffix_array(tokens, n)
    sequence_ids = np.repeat(separators, sequences.sizes + 1)[order]
    ngram_ids = np.cumsum(is_new_ngram) - 1
    sequence_counts = np.bincount(
        ngram_ids[is_new_ngram | _differs_from_previous(sequence_ids)]
    )

    starts = (order - sequence_ids)[is_new_ngram]
    in_bounds = starts + n <= sequences.bounds[sequence_ids[is_new_ngram] + 1]
    return NgramCounts(
        _ngram_hashes(sequences.values, starts[in_bounds], n),
        sequence_counts[in_bounds],
    )


def max_shared_counts(
    sequences: Ragged, n: int, global_counts: NgramCounts | None = None
) -> np.ndarray:
    """Return, for each token, the maximum number of sequences sharing an n-gram that covers it.

    A longer shared substring is covered by its n-grams, so 1 means that the token is in no
    substring of ``n`` or more tokens shared with another sequence. If ``sequences`` is a subset of
    a larger set, pass that set's counts as ``global_counts``; counts of 1 may be omitted.
    """
    hashes, counts = (
        count_ngrams(sequences, n) if global_counts is None else global_counts
    )
    shared_indices = np.flatnonzero(counts > 1)
    shared_indices = shared_indices[np.argsort(hashes[shared_indices])]
    counts_by_start = np.ones(len(sequences.values), np.int64)
    if len(shared_indices):
        starts, local_hashes = all_ngrams(sequences, n)
        candidates = _candidate_indices(local_hashes, hashes[shared_indices])
        starts = starts[candidates]
        local_hashes = local_hashes[candidates]
        nearest = shared_indices.take(
            np.searchsorted(hashes[shared_indices], local_hashes), mode="clip"
        )
        counts_by_start[starts] = np.where(
            hashes[nearest] == local_hashes, counts[nearest], 1
        )
    max_counts = counts_by_start.copy()
    for offset in range(1, n):
        np.maximum(
            max_counts[offset:], counts_by_start[:-offset], out=max_counts[offset:]
        )
    return max_counts


def all_ngrams(sequences: Ragged, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every n-gram, including duplicates."""
    sizes = np.maximum(sequences.sizes - n + 1, 0)
    starts = np.repeat(sequences.bounds[:-1], sizes) + ragged_arange(sizes)
    return starts, _ngram_hashes(sequences.values, starts, n)


def _candidate_indices(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` in ``targets``, plus false positives sharing a prefix."""
    prefix_bits = (8 * len(targets)).bit_length()
    bitmap = np.zeros(1 << prefix_bits, bool)
    bitmap[(targets >> 64 - prefix_bits).view(np.int64)] = True
    return np.flatnonzero(bitmap.take((hashes >> 64 - prefix_bits).view(np.int64)))


def _ngram_hashes(tokens: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram by combining the hashes of its two halves, which may overlap."""
    hashes = mix64(tokens) if n == 1 else tokens
    prefix_length = 1
    while prefix_length < n:
        step = min(prefix_length, n - prefix_length)
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        hashes = mix64(combined)
        prefix_length = prefix_length + step
    return hashes.take(starts)


def _stable_argsort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of non-negative ``keys`` and a mask of where the key changes."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, _differs_from_previous(keys[order])
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << index_bits) - 1, _differs_from_previous(packed >> index_bits)


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
