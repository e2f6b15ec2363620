"""Texts inside a task: Arrow batches of bounded size, seen as NumPy arrays of bytes and hashes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# The working arrays for a stretch of text are some tens of times as large as the text.
SLICE_BYTES = 1 << 20

# In little data, a thorough search for repeats doubles the time and saves next to nothing.
_ZSTD_LEVEL, _QUICK_ZSTD_LEVEL = 7, 3
_SMALL_INPUT_BYTES = 1 << 14

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Ragged:
    """One run of ``values`` per text: text i owns ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, text: int) -> np.ndarray:
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the text that it belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``weights``, of which there is one for each value."""
        filled = self.sizes > 0
        sums = np.add.reduceat(weights, self.bounds[:-1][filled])
        totals = np.zeros(len(self), sums.dtype)
        totals[filled] = sums
        return totals

    def where(self, wanted: np.ndarray) -> "Ragged":
        """The same texts with only the ``wanted`` values."""
        return Ragged.from_sizes(self.values[wanted], self.sums(wanted))

    def distinct(self) -> "Ragged":
        """Each text's different values, sorted."""
        ordered = Ragged(self.values.copy(), self.bounds)
        for text in range(len(self)):
            ordered[text].sort()
        fresh = np.ones(len(self.values) + 1, bool)
        fresh[1:-1] = ordered.values[1:] != ordered.values[:-1]
        fresh[self.bounds] = True
        return ordered.where(fresh[:-1])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Each text's values as raw bytes."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def make_text_udf(
    compute: Callable[..., Sequence], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function whose first argument is a text and whose result is a struct of ``schema``.

    ``compute`` gets an Arrow array per argument, for ``slice_bytes`` of text or one longer text,
    and returns a column for each field.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def over_slices(*arguments: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for part in iter_text_slices(arguments[0], slice_bytes):
            columns = compute(*(argument[part] for argument in arguments))
            arrays = [
                pa.array(column, field.type) for column, field in zip(columns, fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    over_slices.__name__ = compute.__name__
    return F.arrow_udf(over_slices, struct)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive ranges of ``texts``, each within ``slice_bytes`` but for its last text.

    After the last one, the memory that the work on them has freed goes back to the system.
    """
    yield from slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)
    release_freed_memory()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of ``sizes``, each adding up to less than ``limit`` but for its last."""
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, size: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by the number ``key``, in batches of small ``size`` that split no group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for part in slice_by_size(batch[size].to_numpy(), limit):
            rows = batch[part]
            last = group_bounds(rows[key])[-2]
            if last or (held and held[0][key][0] != rows[key][0]):
                yield pa.concat_batches([*held, rows[:last]])
                held = []
            held.append(rows[last:])
    if held:
        yield pa.concat_batches(held)
    release_freed_memory()


def group_bounds(keys: pa.Array) -> list[int]:
    """Where each run of equal numbers starts, and where the last one ends."""
    numbers = keys.to_numpy()
    return [
        0,
        *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(),
        len(numbers),
    ]


def text_bytes(texts: pa.Array) -> Ragged:
    """The bytes of ``texts``, none of which is null, without copying them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return Ragged(values, bounds - bounds[0])


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each of the ``sizes`` in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """A random-looking one-to-one map of unsigned 64-bit numbers."""
    mixed = numbers ^ (numbers >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64(data: np.ndarray, width: int = 8) -> np.ndarray:
    """The eight bytes from every place as a number, or only ``width`` of them if that is less."""
    padded = np.concatenate((data, np.zeros(width + 8, data.dtype)))
    octets = np.ndarray(len(data) + width, "<u8", padded, strides=padded.strides)
    return octets if width >= 8 else octets << 8 * (8 - width)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty span of ``data``, taken eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    octets_at = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    counts = (lengths + 7) >> 3
    places = ragged_arange(counts)
    lasts = np.cumsum(counts) - 1
    octets = octets_at[np.repeat(starts, counts) + (places << 3)]
    octets[lasts] <<= ((-lengths & 7) << 3).astype(np.uint64)
    octets += places.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(octets), lasts - counts + 1) + lengths.astype(
        np.uint64
    )


def compress_bytes(data: bytes) -> bytes:
    """``data`` made small for a shuffle or a checkpoint, which Spark compresses little or not."""
    level = _QUICK_ZSTD_LEVEL if len(data) < _SMALL_INPUT_BYTES else _ZSTD_LEVEL
    return len(data).to_bytes(8) + pa.Codec("zstd", level).compress(data, asbytes=True)


def decompressed(data: bytes) -> bytes:
    """What ``compressed`` was given."""
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def release_freed_memory() -> None:
    """Workers outlive their tasks, and would otherwise stay as large as they have ever been."""
    pa.default_memory_pool().release_unused()
    # This one trims the C heap, which NumPy and the tokenizer use too.
    pa.system_memory_pool().release_unused()
