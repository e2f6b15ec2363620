"""Split batches of text into words and shingles without allocating a string per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chargeloom.llm.batches import Ragged, mix64, span_hashes, text_bytes


def byte_classes(*patterns: str) -> np.ndarray:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none match."""
    class_table = np.zeros(256, np.uint8)
    for class_id, pattern in reversed(list(enumerate(patterns, 1))):
        class_table[list(b"".join(re.findall(pattern.encode(), bytes(range(256)))))] = (
            class_id
        )
    return class_table


@dataclass(frozen=True)
class Words:
    """Start and end offsets of each text's words in ``data``."""

    data: np.ndarray
    starts: Ragged
    ends: np.ndarray

    @classmethod
    def find(cls, texts: pa.Array, class_table: np.ndarray) -> "Words":
        """Find maximal runs of bytes with the same nonzero class; see ``byte_classes``."""
        content = text_bytes(texts)
        classes = np.zeros(len(content.values) + 2, np.uint8)
        classes[1:-1] = np.frombuffer(
            content.values.tobytes().translate(class_table), np.uint8
        )
        is_boundary = classes[1:] != classes[:-1]
        is_boundary[content.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        starts = offsets[classes[offsets + 1] > 0]
        ends = offsets[classes[offsets] > 0]
        return cls(
            content.values,
            Ragged(starts, np.searchsorted(starts, content.bounds)),
            ends,
        )

    def hashes(self) -> Ragged:
        return Ragged(
            span_hashes(self.data, self.starts.values, self.ends), self.starts.bounds
        )

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given batch-wide ``indices`` as strings."""
        offsets = np.concatenate(
            ([0], np.column_stack((self.starts.values, self.ends)).ravel())
        )
        return (
            Ragged(self.data, offsets)
            .to_binary()
            .take(2 * indices + 1)
            .cast(pa.string())
        )


def shingles(word_hashes: Ragged, width: int, whole_if_short: bool = False) -> Ragged:
    """Hash each sliding window of ``width`` word hashes within a text, in order.

    With ``whole_if_short``, a text shorter than ``width`` produces one shingle of all its words.
    """
    remaining = np.repeat(word_hashes.bounds[1:], word_hashes.sizes) - np.arange(
        len(word_hashes.values)
    )
    hashes = word_hashes.values.copy()
    for offset in range(1, width):
        extended = mix64(hashes[:-offset]) + word_hashes.values[offset:]
        np.copyto(hashes[:-offset], extended, where=remaining[:-offset] > offset)
    min_words = (
        np.repeat(np.minimum(word_hashes.sizes, width), word_hashes.sizes)
        if whole_if_short
        else width
    )
    return Ragged(hashes, word_hashes.bounds).where(remaining >= min_words)
