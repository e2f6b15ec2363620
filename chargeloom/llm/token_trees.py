"""Incremental token counts that update after edits without re-encoding the whole text.

Each text is split at pre-token boundaries into leaves of a few words. Two segment trees over the
leaves store the character and token counts of every subtree: the first locates the leaves affected
by an edit, and the root of the second is the total token count. Each tree is an array with its root
at index 1, the children of n at 2n and 2n + 1, and its leaves in the second half.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.batches import Ragged, make_text_udf
from chargeloom.llm.rows import sanitize_text, with_struct_fields
from chargeloom.llm.tokens import Encoder

EDITS_TYPE = "ARRAY<STRUCT<start: BIGINT, length: BIGINT, replacement: STRING>>"

# Target number of chunks per new leaf. A leaf is split once edits grow it to four times this size.
LEAF_CHUNKS = 16
_MAX_LEAF_CHUNKS = 4 * LEAF_CHUNKS

_TREE_NAMES = ("char_tree", "token_tree")
_TREE_FIELDS = "n_tokens BIGINT, char_tree ARRAY<INT>, token_tree ARRAY<INT>"
_CHARS, _TOKENS = 0, 1


@dataclass
class _Change:
    """Replacement ``text`` for the character range ``[start, end)``."""

    start: int
    end: int
    text: str


@dataclass
class _Region(_Change):
    """A change aligned to a contiguous range of ``leaves``."""

    leaves: range


def build_token_trees(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``n_tokens``, ``char_tree`` and ``token_tree`` columns to store with the text.

    A null or empty text has 0 tokens.
    """

    def build_batch(texts: pa.Array) -> list:
        return _tree_columns(list(_build_trees(encoder, texts)))

    return with_struct_fields(
        docs, make_text_udf(build_batch, _TREE_FIELDS)(sanitize_text())
    )


def apply_edits(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update its trees and ``n_tokens``.

    An edit replaces ``length`` code points at ``start`` with ``replacement``. Offsets are 0-based
    and refer to the original text; edits with the same start keep their order. Each edit is clamped
    to the text bounds and trimmed so it does not overlap earlier edits. Null edits and edits without
    a start are ignored; a null length, replacement or text is treated as empty. Trees that are
    missing, malformed or do not match the text length are rebuilt first.

    Drops ``edits`` and adds ``n_tokens_before`` and ``reencoded_chars``, the number of characters
    re-encoded for the edits.
    """

    def edit_batch(
        texts: pa.Array, char_trees: pa.Array, token_trees: pa.Array, edits: pa.Array
    ) -> list:
        originals = texts.to_pylist()
        stored_trees = list(map(_load_tree, originals, char_trees, token_trees))
        rebuilt_trees = _build_trees(
            encoder, texts.filter([tree is None for tree in stored_trees])
        )
        trees = [next(rebuilt_trees) if tree is None else tree for tree in stored_trees]
        tokens_before = [tree.item(_TOKENS, 1) for tree in trees]
        dirty = [
            list(regions)
            for regions in map(_dirty_regions, originals, trees, edits.to_pylist())
        ]
        dirty_texts = pa.array(
            [region.text for regions in dirty for region in regions], pa.string()
        )
        sizes = _chunk_sizes(encoder, dirty_texts)
        for row, regions in enumerate(dirty):
            for region, chunk_offsets in reversed(list(zip(regions, sizes))):
                trees[row] = _replace_leaves(trees[row], region.leaves, chunk_offsets)
        reencoded_chars = [
            sum(len(region.text) for region in regions) for regions in dirty
        ]
        return [
            list(map(_apply_changes, originals, dirty)),
            *_tree_columns(trees),
            tokens_before,
            reencoded_chars,
        ]

    schema = (
        f"text STRING, {_TREE_FIELDS}, n_tokens_before BIGINT, reencoded_chars BIGINT"
    )
    tree_cols = (
        F.col(name) if name in docs.columns else F.lit(None) for name in _TREE_NAMES
    )
    edits = F.transform(
        "edits", lambda edit: F.struct(edit.start, edit["length"], edit.replacement)
    )
    udf_args = (
        sanitize_text(),
        *(tree.cast("array<int>") for tree in tree_cols),
        edits.cast(EDITS_TYPE),
    )
    return with_struct_fields(docs, make_text_udf(edit_batch, schema)(*udf_args)).drop(
        "edits"
    )


def _build_trees(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    return (
        _build_tree(_leaf_sizes(chunk_offsets))
        for chunk_offsets in _chunk_sizes(encoder, texts)
    )


def _chunk_sizes(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a two-row array per text with the character and token offsets of its chunk boundaries."""
    encoded = encoder.encode(texts)
    char_counts = encoded.chunk_bytes.sums(encoded.chunk_bytes.values & 0xC0 != 0x80)
    offsets = np.stack((np.append(0, np.cumsum(char_counts)), encoded.chunk_ids.bounds))
    return (
        offsets[:, first : last + 1]
        for first, last in zip(encoded.bounds, encoded.bounds[1:])
    )


def _leaf_sizes(chunk_offsets: np.ndarray, num_leaves: int | None = None) -> np.ndarray:
    """Split chunks evenly into ``num_leaves`` leaves (default: as needed) and return the leaf sizes."""
    num_chunks = chunk_offsets.shape[1] - 1
    num_leaves = num_leaves or num_chunks // LEAF_CHUNKS + 1
    return np.diff(
        chunk_offsets[:, np.arange(num_leaves + 1) * num_chunks // num_leaves]
    )


def _build_tree(leaves: np.ndarray) -> np.ndarray:
    width = 1 << (leaves.shape[1] - 1).bit_length()
    tree = np.zeros((2, 2 * width), np.int32)
    tree[:, width : width + leaves.shape[1]] = leaves
    while width > 1:
        children = tree[:, width : 2 * width]
        tree[:, width // 2 : width] = children[:, ::2] + children[:, 1::2]
        width //= 2
    return tree


def _load_tree(
    text: str, chars: pa.ListScalar, tokens: pa.ListScalar
) -> np.ndarray | None:
    if any(not tree.is_valid or tree.values.null_count for tree in (chars, tokens)):
        return None
    num_nodes = len(chars)
    if (
        num_nodes == len(tokens) > 1
        and num_nodes.bit_count() == 1
        and chars[1].as_py() == len(text)
    ):
        return np.stack((chars.values.to_numpy(), tokens.values.to_numpy()))
    return None


def _dirty_regions(
    text: str, tree: np.ndarray, edits: list[dict] | None
) -> Iterator[_Region]:
    """Yield the regions that need re-encoding, in order.

    A region includes the leaves containing the characters on either side of an edit. This keeps the
    characters around its boundaries unchanged, so no pre-token can span a region boundary.
    """
    chars = tree[_CHARS]
    changes = list(_changes(len(text), edits))
    if not text:
        yield _Region(0, 0, _apply_changes(text, changes), range(len(chars) // 2))
        return
    first_leaves = [_find_leaf(chars, max(change.start - 1, 0)) for change in changes]
    group_start = 0
    for next_index, change in enumerate(changes, 1):
        last_leaf, _, end = _find_leaf(chars, min(change.end, len(text) - 1))
        if next_index == len(changes) or first_leaves[next_index][0] > last_leaf:
            first_leaf, start, _ = first_leaves[group_start]
            new_text = _apply_changes(text, changes[group_start:next_index], start, end)
            yield _Region(start, end, new_text, range(first_leaf, last_leaf + 1))
            group_start = next_index


def _changes(text_length: int, edits: list[dict] | None) -> Iterator[_Change]:
    """Yield the edits sorted by start, clamped to the text and trimmed to avoid overlaps."""
    valid_edits = (edit for edit in edits or () if edit["start"] is not None)
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["start"] + (edit["length"] or 0), start), text_length)
        yield _Change(start, end, edit["replacement"] or "")


def _apply_changes(
    text: str, changes: list[_Change], start: int = 0, end: int | None = None
) -> str:
    """Return ``text[start:end]`` with ``changes`` applied."""
    parts = []
    for change in changes:
        parts += text[start : change.start], change.text
        start = change.end
    return "".join([*parts, text[start:end]])


def _find_leaf(chars: np.ndarray, position: int) -> tuple[int, int, int]:
    """Return the index, start and end of the leaf containing the character at ``position``."""
    node, start, num_leaves = 1, 0, len(chars) // 2
    while node < num_leaves:
        node *= 2
        if position >= start + chars.item(node):
            start += chars.item(node)
            node += 1
    return node - num_leaves, start, start + chars.item(node)


def _replace_leaves(
    tree: np.ndarray, leaves: range, chunk_offsets: np.ndarray
) -> np.ndarray:
    """Distribute chunks across ``leaves`` and update ancestor sums, rebuilding the tree on overflow."""
    leaf_offset = tree.shape[1] // 2
    start = leaf_offset + leaves.start
    end = leaf_offset + leaves.stop
    if chunk_offsets.shape[1] > len(leaves) * _MAX_LEAF_CHUNKS:
        tail = tree[:, end:]
        return _build_tree(
            np.hstack(
                (
                    tree[:, leaf_offset:start],
                    _leaf_sizes(chunk_offsets),
                    tail[:, tail[_CHARS] > 0],
                )
            )
        )
    tree[:, start:end] = _leaf_sizes(chunk_offsets, len(leaves))
    while start > 1:
        start, end = start // 2, (end + 1) // 2
        children = tree[:, 2 * start : 2 * end]
        tree[:, start:end] = children[:, ::2] + children[:, 1::2]
    return tree


def _tree_columns(trees: list[np.ndarray]) -> list:
    sizes = np.array([tree.shape[1] for tree in trees])
    columns = (Ragged.from_sizes(row, sizes).to_lists() for row in np.hstack(trees))
    return [[tree.item(_TOKENS, 1) for tree in trees], *columns]
