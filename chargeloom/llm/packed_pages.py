"""Binary serialization of page blocks that supports columnar reads across many pages.

A *packed* page holds each block's text terminated by a line feed, then a tab, then the remaining
fields of each block. Block text never contains either delimiter. Equal pages serialize to identical
bytes, and a page with no blocks serializes to an empty byte string.
"""

import struct
from collections.abc import Sequence

import numpy as np

from chargeloom.llm.batches import GOLDEN_GAMMA, Ragged, mix64, span_hashes
from chargeloom.llm.html_blocks import Block

Page = tuple[Block, ...]

_FIELD_CODES = "IIII???"
_FIELDS = f"<{_FIELD_CODES}"
_BLOCK_DTYPE = np.dtype(
    [(name, f"<{code}") for name, code in zip(Block._fields[1:], _FIELD_CODES)]
)


def packed_page(blocks: Sequence[Block]) -> bytes:
    if not blocks:
        return b""
    texts = "\n".join([block.text for block in blocks]).encode()
    return (
        texts
        + b"\n\t"
        + b"".join([struct.pack(_FIELDS, *block[1:]) for block in blocks])
    )


def unpacked_page(page: bytes) -> Page:
    texts, _, fields = page.partition(b"\t")
    blocks = zip(texts.decode().split("\n"), struct.iter_unpack(_FIELDS, fields))
    return tuple([Block(text, *field_values) for text, field_values in blocks])


def block_columns(pages: Sequence[bytes]) -> tuple[Ragged, Ragged]:
    """Read packed ``pages`` into word hashes grouped by block and non-text block fields grouped by page."""
    texts, _, fields = zip(*(page.partition(b"\t") for page in pages))
    block_counts = np.array(list(map(len, fields))) // _BLOCK_DTYPE.itemsize
    blocks = Ragged.from_sizes(
        np.frombuffer(b"".join(fields), _BLOCK_DTYPE), block_counts
    )
    return _word_hashes(b"".join(texts)), blocks


def _word_hashes(texts: bytes) -> Ragged:
    """Return the word hashes for each line. Every word must be followed by exactly one space or line feed.

    Nearly all words are fully covered by their first and last eight bytes, which are fast to hash.
    """
    data = np.frombuffer(texts + bytes(8), np.uint8)
    ends = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    lengths = np.diff(ends, prepend=-1) - 1
    starts = ends - lengths
    uint64_windows = np.ndarray(len(texts), "<u8", data, strides=(1,))
    hashes = mix64(
        uint64_windows[starts] << (np.maximum(8 - lengths, 0) << 3).view(np.uint64)
    )
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = mix64(
        hashes[over_8_bytes] + uint64_windows[ends[over_8_bytes] - 8]
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    hashes[over_16_bytes] = span_hashes(
        data, starts[over_16_bytes], ends[over_16_bytes]
    )
    return Ragged(
        hashes, np.append(0, np.flatnonzero(data.take(ends) == ord("\n")) + 1)
    )
