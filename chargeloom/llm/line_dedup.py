"""Remove exact and near-duplicate lines across a corpus.

Near duplicates are found with the segment partitioning of Li et al., "Pass-Join" (2011). A line
with an edit threshold of t is split into t + 1 segments, so any similar line contains one of them
unchanged. More precisely, it contains some segment i with at most i edits before it and t - i after
it, which leaves very few positions to probe.

Lines of similar length share a *length class*, which determines their segment width, and segments
at a similar offset from the nearer end share a *zone*. One probe covers a whole class and zone.
Both widen as lines get longer, so the number of probes stays linear in the line length. Probes are
shuffled as the range of text they cover, partitioned into one *lane* per class, side and zone; see
the ``stretches`` module.

Longer lines have s *spare* segments, so similar lines share s + 1. Each line can then skip its s most
frequent shared segments, and a line with only chance matches is never compared with other lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.llm.batches import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    Ragged,
    ragged_arange,
    sliding_uint64,
    slice_by_size,
    release_freed_memory,
    mix64,
    iter_text_slices,
    text_bytes,
)
from chargeloom.llm.edit_distance import (
    MAX_JOINT_LIMIT,
    many_within_edits,
    within_edits,
)
from chargeloom.llm.linking import find_duplicates, content_hash
from chargeloom.llm.rows import (
    document_key,
    let,
    named_struct,
    sanitize_text,
    join_document_results,
)
from chargeloom.llm.sieve import Sieve
from chargeloom.llm.stretches import (
    PACKED_COLUMNS,
    Stretches,
    places_by_value,
    shared_keys,
)
from chargeloom.llm.words import shingles
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, join_unique

# Lanes that would exceed this number of segments are split.
SEGMENTS_PER_LANE_SETTING = "spark.chargeloom.segmentsPerLane"
_DEFAULT_SEGMENTS_PER_LANE = 4_000_000

# Generate probe ranges from this much text at a time, so that each lane's ranges compress well.
_SEGMENT_BATCH_BYTES = 8 << 20

# The working arrays for this much text fit in the CPU cache.
_CACHED_BYTES = 1 << 16

_RUN_CHARS = 8
_CHUNK_CHARS = 5
_CHUNK_BITS = 18
_LETTER_BINS = 64

# The chunk filter is worthwhile once verifying a line's candidates costs this many edit distance steps.
_MIN_STEPS_SAVED = 2500

# Rekeying a line by its rarest n-grams replicates it to roughly this many tiles or more.
_NON_CORE_BLOCK_THRESHOLD = 64


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold of one edit per ``chars_per_edit`` characters of the shorter line.

    The threshold is uncapped unless ``max_edits`` is set; 0 matches exact duplicates only.
    """

    max_edits: int | None = None
    chars_per_edit: int = 20

    # Edit distances are vectorized across the pairs in a batch, and each step has a fixed overhead.
    batch_bytes = 2 * SLICE_BYTES

    def __post_init__(self):
        if self.max_edits is not None and self.max_edits < 0:
            raise ValueError("max_edits must be at least 0.")
        if self.chars_per_edit < (1 if self.max_edits == 0 else 2):
            raise ValueError("chars_per_edit must leave some of a line unedited.")

    def edits(self, length: np.ndarray | int) -> np.ndarray | int:
        edit_limit = length // self.chars_per_edit
        return (
            edit_limit
            if self.max_edits is None
            else np.minimum(edit_limit, self.max_edits)
        )

    def among(self, lines: pa.Array) -> "_EditTest":
        return _EditTest(self, lines)

    def features(self, lines: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each line's distinct character n-grams and how many a similar line may be missing.

        An edit only changes the n-grams that overlap it.
        """
        code_points = _code_points(lines.to_pylist())
        hashes = mix64(code_points.values.astype(np.uint64))
        ngrams = shingles(Ragged(hashes, code_points.bounds), _RUN_CHARS, True)
        return ngrams.distinct(), self.edits(code_points.sizes) * _RUN_CHARS


def remove_repeated_lines(
    docs: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    short_line_copies: int = 10,
) -> DataFrame:
    """Deduplicate similar lines, keeping the first in each cluster by ``doc_id`` and line number.

    A cluster is a connected component of line pairs within ``tolerance``, within or across documents.
    Edit distance is measured in code points. Lines are split on line feeds, and blank lines are kept.
    *Short* lines, under ``tolerance.chars_per_edit`` characters, must match exactly. Because a few
    copies can occur by chance, a short line is only deduplicated if it appears at least
    ``short_line_copies`` times in the corpus.

    Replaces ``text`` and adds ``n_lines``, ``n_removed``, ``removed`` (the zero-based ``line_no`` of
    each removed line, with the ``first_doc_id`` and ``first_line_no`` of the retained line) and
    ``exhausted`` (deduplication removed all of the long lines, or all of the non-blank lines).
    Null text stays null and has no lines.
    """
    lines = (
        docs.select(F.explode_outer(F.split(sanitize_text(), "\n")).alias("text"))
        .where(
            (F.octet_length("text") >= tolerance.chars_per_edit)
            & _has_content(F.col("text"))
        )
        .select(content_hash(F.col("text")).alias("member"), "text")
    )
    positions = _index_line_positions(docs)
    is_short = F.col("length") < tolerance.chars_per_edit
    shared = checkpoint_and_measure(
        _find_shared_keys(lines, positions.where(~is_short), tolerance)
    )
    candidates = Sieve.of(shared.frame, F.col("owner"), shared.rows).sift(
        positions, F.col("member.high")
    )
    members = candidates.selectExpr("member.high AS owner", "member", "size").distinct()
    long_duplicates = find_duplicates(
        checkpoint(join_unique(members, shared.frame, ["owner"]).drop("owner")),
        lines,
        tolerance,
        positions.where(~is_short),
        _NON_CORE_BLOCK_THRESHOLD,
    )
    duplicates = long_duplicates.union(
        _find_frequent_duplicates(positions.where(is_short), short_line_copies)
    )
    removal = named_struct(
        line_no=F.col("place.line_no"),
        first_doc_id=F.col("first.document.doc_id"),
        first_line_no=F.col("first.line_no"),
    )
    removals = duplicates.groupBy(F.col("place.document").alias("document")).agg(
        F.sort_array(F.collect_set(removal)).alias("removed")
    )
    return join_document_results(
        docs, checkpoint(removals), partial(_remove_duplicate_lines, tolerance)
    )


def segment_keys(lines: pa.Array, tolerance: EditTolerance) -> Ragged:
    """Return the probe hashes for each line.

    These cover the line's own segments and at least one segment of every line of equal or shorter
    length within ``tolerance``.
    """
    line_ids = [np.zeros(0, np.int64)]
    keys = [np.zeros(0, np.int64)]
    for row in _generate_probe_ranges(lines, np.arange(len(lines)), tolerance):
        probe_ranges = Stretches.unpacked(pa.Table.from_pylist([row]))
        line_ids.append(np.repeat(probe_ranges.owners, probe_ranges.probes))
        keys.append(probe_ranges.probe_keys().view(np.int64) ^ row["lane"])
    line_ids = np.concatenate(line_ids)
    keys = np.concatenate(keys)
    return Ragged.from_sizes(
        keys[np.argsort(line_ids)], np.bincount(line_ids, minlength=len(lines))
    )


def _index_line_positions(docs: DataFrame) -> DataFrame:
    """Return the ``place``, ``member``, ``size`` and ``length`` of each non-blank line.

    The checkpoint has one row per document, which is smaller and faster to read than one row per line.
    """

    def build_line_metadata(line: Column) -> Column:
        metadata = named_struct(
            member=content_hash(line), size=F.octet_length(line), length=F.length(line)
        )
        return F.when(_has_content(line), metadata)

    lines = F.transform(F.split(sanitize_text(), "\n"), build_line_metadata)
    return (
        checkpoint(docs.select(document_key().alias("document"), lines.alias("lines")))
        .select("document", F.posexplode_outer("lines").alias("line_no", "line"))
        .where("line IS NOT NULL")
        .select(F.struct("document", "line_no").alias("place"), "line.*")
    )


def _find_shared_keys(
    lines: DataFrame, positions: DataFrame, tolerance: EditTolerance
) -> DataFrame:
    """Return blocking ``keys`` per ``owner`` (``member.high``); similar lines share at least one."""
    length_counts = positions.groupBy("length").count().toArrow()
    lengths, counts = (
        column.to_numpy().astype(np.int64) for column in length_counts.columns
    )
    classes = _LengthClasses(tolerance, lengths.max(initial=0))
    max_segments = int(
        lines.sparkSession.conf.get(
            SEGMENTS_PER_LANE_SETTING, str(_DEFAULT_SEGMENTS_PER_LANE)
        )
    )
    loads = np.bincount(classes.of(lengths), counts) / max_segments

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            unique_idx = np.unique(batch["high"].to_numpy(), return_index=True)[1]
            # Sort by size so that lines in the same lane are close together in memory.
            batch = batch.take(
                unique_idx[
                    pc.binary_length(batch["text"]).to_numpy()[unique_idx].argsort()
                ]
            )
            if rows := list(
                _generate_probe_ranges(
                    batch["text"], batch["high"].to_numpy(), tolerance, loads
                )
            ):
                yield pa.RecordBatch.from_pylist(rows)

    packed_ranges = lines.select("member.high", "text").mapInArrow(
        segment_batches, PACKED_COLUMNS
    )
    return shared_keys(packed_ranges, int(lengths @ counts))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of roughly ``_SEGMENT_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _SEGMENT_BATCH_BYTES:
                combined = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield combined
    if buffer:
        yield pa.concat_batches(buffer)
    release_freed_memory()


class _LengthClasses:
    """Minimum length (``least``), ``spare`` segment count and segment ``widths`` per length class."""

    def __init__(self, tolerance: EditTolerance, max_length: int):
        quarter_edits = _geometric_steps(
            4 * max_length // tolerance.chars_per_edit + 4, 4
        )[4:]
        self.least = np.unique(quarter_edits * tolerance.chars_per_edit // 4)
        edit_limits = tolerance.edits(self.least)
        self.spare = (edit_limits + 4) // 8
        self.widths = self.least // (edit_limits + 1 + self.spare)

    def of(self, lengths: np.ndarray) -> np.ndarray:
        """Return the class index for each length, or -1 for short lines."""
        return np.searchsorted(self.least, lengths, "right") - 1


def _generate_probe_ranges(
    lines: pa.Array,
    line_ids: np.ndarray,
    tolerance: EditTolerance,
    loads: np.ndarray | None = None,
) -> Iterator[dict]:
    """Yield packed text ranges that could contain a segment of a similar line of equal or shorter length.

    Segments are taken alternately from the start (side 0) and the end (side 1) of a line. For each
    length class, ``loads`` is the number of lanes needed to hold one segment from each of its lines.
    """
    chars = _letters(lines)
    lengths = chars.sizes
    edit_limits = tolerance.edits(chars.sizes)
    classes = _LengthClasses(tolerance, lengths.max(initial=0))
    line_class = classes.of(lengths)
    min_class = np.maximum(classes.of(lengths - edit_limits), 0)
    probe_lines, class_offsets = _expand_counts(line_class - min_class + 1)
    for class_id, rows in places_by_value(min_class[probe_lines] + class_offsets):
        width = int(classes.widths[class_id])
        n_spare = int(classes.spare[class_id])
        for side in (0, 1):
            line_idx = probe_lines[rows]
            last_rank = (edit_limits[line_idx] + n_spare - side) // 2
            zone_bounds = _geometric_steps(last_rank.max(), 2).tolist()
            for zone, (low, end) in enumerate(pairwise(zone_bounds)):
                line_idx = line_idx[last_rank >= low]
                last_rank = last_rank[last_rank >= low]
                high = np.minimum(end - 1, last_rank)
                last_start = lengths[line_idx] - width
                # A segment with k segments between it and its end of the line shifts by at most k characters.
                min_offset = low * (width - 1)
                max_offset = np.minimum(high * (width + 1), last_start)
                probe_ranges = Stretches(
                    chars.values,
                    width,
                    line_ids[line_idx],
                    starts=chars.bounds[line_idx]
                    + (last_start - max_offset if side else min_offset),
                    probes=max_offset - min_offset + 1,
                    leads=(
                        max_offset - high * width
                        if side
                        else np.full_like(line_idx, low)
                    ),
                    segments=(line_class[line_idx] == class_id) * (high - low + 1),
                )
                n_splits = (
                    1 if loads is None else int(np.ceil(loads[class_id] * (end - low)))
                )
                yield from probe_ranges.packed(
                    class_id << 48 | zone << 33 | side << 32, n_spare, n_splits
                )


def _geometric_steps(limit: int, steps_per_doubling: int) -> np.ndarray:
    """Return roughly geometrically spaced integers from 0 until ``limit`` is exceeded.

    ``steps_per_doubling`` must be a power of two.
    """
    steps = [0]
    while steps[-1] <= limit:
        steps.append(
            steps[-1]
            + max((1 << steps[-1].bit_length()) // (2 * steps_per_doubling), 1)
        )
    return np.array(steps)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based offset of each repeat."""
    return np.repeat(np.arange(len(counts)), counts), ragged_arange(counts)


class _EditTest:
    """Check whether pairs of lines are within the edit distance allowed by ``tolerance``."""

    def __init__(self, tolerance: EditTolerance, lines: pa.Array):
        self._lines = lines
        self._letters = _letters(lines)
        self._lengths = self._letters.sizes
        self._edits = tolerance.edits(self._lengths)
        encoded = text_bytes(lines)
        non_latin1_bounds = np.searchsorted(
            np.flatnonzero(encoded.values > 0xC3), encoded.bounds
        )
        self._is_folded = np.diff(non_latin1_bounds) > 0
        self._tallies = _letter_histograms(self._letters)
        self._runs = Ragged(
            sliding_uint64(self._letters.values, _CHUNK_CHARS), self._letters.bounds
        )
        counts = self._lengths // _CHUNK_CHARS
        starts = (
            np.repeat(self._runs.bounds[:-1], counts)
            + ragged_arange(counts) * _CHUNK_CHARS
        )
        self._chunks = Ragged.from_sizes(
            _chunk_slots(self._runs.values[starts]), counts
        )
        self._lacks = np.ones(1 << _CHUNK_BITS, bool)

    def plausible(self, lines: np.ndarray | int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of possible matches, exact for pairs with an edit limit up to ``MAX_JOINT_LIMIT``."""
        lines = np.broadcast_to(lines, candidates.shape)
        edit_limits = np.minimum(self._edits[candidates], self._edits[lines])
        mask = np.abs(self._lengths[candidates] - self._lengths[lines]) <= edit_limits
        active = np.flatnonzero(mask)
        mask[active] = (
            self._surplus_letters(lines[active], candidates[active])
            <= edit_limits[active]
        )
        active = np.flatnonzero(mask & (self._lengths[candidates] >= _CHUNK_CHARS))
        estimated_steps = np.bincount(lines[active], (edit_limits[active] + 1) ** 2)
        active = active[estimated_steps[lines[active]] >= _MIN_STEPS_SAVED]
        for line, positions in places_by_value(lines[active]):
            idx = active[positions]
            mask[idx] = self._lacked_chunks(line, candidates[idx]) <= edit_limits[idx]

        idx = np.flatnonzero(mask & (edit_limits <= MAX_JOINT_LIMIT))
        if len(idx):
            mask[idx] = many_within_edits(
                self._letters, lines[idx], candidates[idx], edit_limits[idx]
            )
        idx = idx[
            mask[idx] & (self._is_folded[lines[idx]] | self._is_folded[candidates[idx]])
        ]
        if len(idx):
            unique_lines, pairs = np.unique(
                (lines[idx], candidates[idx]), return_inverse=True
            )
            code_points = _code_points(self._lines.take(unique_lines).to_pylist())
            mask[idx] = many_within_edits(code_points, *pairs, edit_limits[idx])
        return mask

    def confirms(self, line: int, candidate: int) -> bool:
        edit_limit = int(min(self._edits[line], self._edits[candidate]))
        if edit_limit <= MAX_JOINT_LIMIT:
            return True
        left = self._lines[line].as_py()
        right = self._lines[candidate].as_py()
        code_points = _code_points([left, right])
        suffix_len = _common_prefix_length(code_points[0][::-1], code_points[1][::-1])
        return within_edits(
            left[: len(left) - suffix_len], right[: len(right) - suffix_len], edit_limit
        )

    def _surplus_letters(self, lines: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on edit distance from character histograms.

        Each excess occurrence of a character in the longer line of a pair requires an edit.
        """
        deltas = self._tallies.take(lines, axis=0)
        deltas -= self._tallies.take(candidates, axis=0)
        l1_distance = np.abs(deltas, out=deltas).sum(axis=1, dtype=np.int32)
        return (
            l1_distance + np.abs(self._lengths[lines] - self._lengths[candidates])
        ) // 2

    def _lacked_chunks(self, line: int, candidates: np.ndarray) -> np.ndarray:
        """Return a lower bound on edit distance from each candidate's non-overlapping chunks.

        Each chunk that does not occur in ``line`` requires an edit.
        """
        first = candidates.min()
        slots = _chunk_slots(self._runs[line])
        bounds = self._chunks.bounds[first : candidates.max() + 2]
        self._lacks[slots] = False
        is_missing = self._lacks.take(self._chunks.values[bounds[0] : bounds[-1]])
        self._lacks[slots] = True
        return np.add.reduceat(is_missing, bounds[:-1] - bounds[0], dtype=np.int32)[
            candidates - first
        ]


def _code_points(lines: list[str]) -> Ragged:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    return Ragged.from_sizes(code_points, np.array(list(map(len, lines))))


def _letters(lines: pa.Array) -> Ragged:
    """Map each character to one byte. Characters outside Latin-1 can collide, which only adds candidates."""
    encoded = text_bytes(lines)
    char_arrays = [np.zeros(0, np.uint8)]
    for row_slice in slice_by_size(encoded.sizes, _CACHED_BYTES):
        data = _slice_flat_values(encoded, row_slice).copy()
        is_continuation = data & 0xC0 == 0x80
        positions = np.flatnonzero(is_continuation)
        prev_bytes = data[positions - 1]
        data[positions] += 0x80 + (prev_bytes << 6) + (prev_bytes >> 2 & 15) * 101
        char_arrays.append(data[~np.roll(is_continuation, -1)])
    return Ragged.from_sizes(
        np.concatenate(char_arrays), pc.utf8_length(lines).to_numpy()
    )


def _letter_histograms(chars: Ragged) -> np.ndarray:
    """Return binned character counts, with one row per line."""
    histograms = np.empty((len(chars), _LETTER_BINS), np.int32)
    lengths = chars.sizes
    for row_slice in slice_by_size(lengths, _CACHED_BYTES):
        total_bins = histograms[row_slice].size
        bins = np.repeat(np.arange(0, total_bins, _LETTER_BINS), lengths[row_slice])
        bins += _slice_flat_values(chars, row_slice) & _LETTER_BINS - 1
        histograms[row_slice] = np.bincount(bins, minlength=total_bins).reshape(
            -1, _LETTER_BINS
        )
    return histograms


def _slice_flat_values(lines: Ragged, row_slice: slice) -> np.ndarray:
    return lines.values[lines.bounds[row_slice.start] : lines.bounds[row_slice.stop]]


def _chunk_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams * GOLDEN_GAMMA >> 64 - _CHUNK_BITS).view(np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())


def _find_frequent_duplicates(lines: DataFrame, min_copies: int) -> DataFrame:
    """Return each duplicate's ``place`` and ``first`` occurrence, for lines with at least ``min_copies``."""
    positions = checkpoint(lines.select("place", "member"))
    frequent = checkpoint_and_measure(
        positions.groupBy("member")
        .agg(F.min("place").alias("first"), F.count("*").alias("count"))
        .where(F.col("count") >= min_copies)
    )
    with_first = join_lookup(positions, frequent, ["member"], tallies=frequent.frame)
    return with_first.where("place != first").select("place", "first")


def _has_content(line: Column) -> Column:
    """Check whether a line is non-blank.

    The first character is almost always enough to decide, which avoids the full scan needed to trim.
    """
    return (line >= "!") | (F.btrim(line, F.lit(" \t\r")) != "")


def _remove_duplicate_lines(tolerance: EditTolerance, found: Column) -> Column:
    removed = F.coalesce(found.removed, F.array())

    def slice_after_removal(lines: Column, removal_idx: Column) -> Column:
        """Return the lines between one removed line and the next."""
        start = F.coalesce(F.get(removed, removal_idx).line_no + 1, F.lit(0))
        end = F.coalesce(F.get(removed, removal_idx + 1).line_no, F.size(lines))
        return F.slice(lines, start + 1, end - start)

    def get_retained_lines(lines: Column) -> Column:
        removal_indices = F.sequence(F.lit(-1), F.size(removed) - 1)
        return F.flatten(
            F.transform(removal_indices, lambda idx: slice_after_removal(lines, idx))
        )

    def is_long(line: Column) -> Column:
        return (F.substring(line, tolerance.chars_per_edit, 1) != "") & _has_content(
            line
        )

    def build_result(lines: Column, retained: Column) -> Column:
        all_long_removed, all_content_removed = (
            ~F.exists(retained, predicate) & F.exists(lines, predicate)
            for predicate in (is_long, _has_content)
        )
        return named_struct(
            text=F.array_join(retained, "\n"),
            n_lines=(F.zeroifnull(F.array_size(retained)) + F.size(removed)).cast(
                "bigint"
            ),
            n_removed=F.size(removed).cast("bigint"),
            removed=removed,
            exhausted=(F.size(removed) > 0) & (all_long_removed | all_content_removed),
        )

    split_lines = F.split(F.make_valid_utf8("text"), "\n")
    return let(
        split_lines,
        lambda lines: let(get_retained_lines(lines), partial(build_result, lines)),
    )
