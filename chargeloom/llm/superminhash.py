"""SuperMinHash signatures (Ertl, 2017), vectorized over many sets.

Each element has its own random permutation of the signature slots and draws a random value between
j and j + 1 for its j-th slot. Each slot keeps its minimum value. Since one element rarely supplies
the minimum of several slots, the fraction of equal slots estimates Jaccard similarity with lower
variance than plain MinHash. Later values are always larger, so a signature is complete once no slot
is empty, which for a large set takes one step per element.
"""

import numpy as np

from chargeloom.llm.batches import GOLDEN_GAMMA, Ragged, mix64

EMPTY = np.iinfo(np.int64).max

_FRACTION_BITS = 40


def compute_signatures(sets: Ragged, num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values for each set of distinct 64-bit elements.

    The signature of an empty set is filled with ``EMPTY``.
    """
    signatures = np.full((len(sets), num_slots), EMPTY)
    elements, set_ids = sets.values, sets.owners
    first_slots, values = draw_swaps_and_values(elements, 0, num_slots)
    np.minimum.at(signatures.ravel(), set_ids * num_slots + first_slots, values)

    # Continue the Fisher-Yates shuffle only for elements of sets that still have empty slots.
    is_active = (signatures == EMPTY).any(axis=1)[set_ids]
    elements = elements[is_active]
    set_ids = set_ids[is_active]
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    starts = np.arange(len(elements)) * num_slots
    permutations[starts + first_slots[is_active]] = 0
    for step in range(1, num_slots):
        if not len(elements):
            break
        swap_indices, values = draw_swaps_and_values(elements, step, num_slots)
        np.minimum.at(
            signatures.ravel(),
            set_ids * num_slots + permutations[starts + swap_indices],
            values,
        )
        permutations[starts + swap_indices] = permutations[starts + step]
        active_sets, counts = np.unique(set_ids, return_counts=True)
        is_active = np.repeat(signatures[active_sets].max(axis=1) == EMPTY, counts)
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        starts = starts[is_active]
    return signatures


def draw_swaps_and_values(
    elements: np.ndarray, step: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's Fisher-Yates swap index and candidate slot value for one step."""
    random_bits = mix64(elements + np.uint64((step + 1) * int(GOLDEN_GAMMA) % 2**64))
    high_bits = (random_bits >> np.uint64(_FRACTION_BITS)).view(np.int64)
    fraction = random_bits.view(np.int64) & ((1 << _FRACTION_BITS) - 1)
    swap_indices = step + (high_bits * (num_slots - step) >> (64 - _FRACTION_BITS))
    return swap_indices, (step << _FRACTION_BITS) | fraction


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
