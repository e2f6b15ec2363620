"""Helpers for running Arrow UDFs and avoiding repeated expression evaluation."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from chargeloom.session import set_defaults

ColumnOrName = Column | str

# A row can hold an entire file block, which expands to tens of times its size when processed.
SLICE_BYTES = 1 << 20

# By default, Spark sends up to 64 MB per batch, and a worker holds several copies of it.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a column's expression into every filter that references it. It does not
    push those filters below a generator, so the columns are produced by a single-row generator.
    """
    return with_fields_once(
        rows, F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def with_fields_once(rows: DataFrame, struct: Column) -> DataFrame:
    """Add all fields of ``struct`` as columns, evaluated once as in ``with_columns_once``."""
    return rows.select("*", F.inline(F.array(struct)))


def apply_per_batch(
    func: Callable[..., pa.Array], return_type: pa.DataType, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` to ``columns`` as Arrow arrays, in slices of up to ``SLICE_BYTES`` or one row.

    Each result is streamed out of Python before the next is computed, regardless of Spark's batch
    size. Sets the session's Arrow batch limit to ``BATCH_BYTES`` unless it is already configured.
    """
    set_defaults(SparkSession.active(), {BATCH_BYTES_SETTING: str(BATCH_BYTES)})

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in _iter_slices(batch):
                yield func(*rows.flatten())
        # Workers are reused across tasks and would otherwise stay at their peak memory usage.
        pa.default_memory_pool().release_unused()

    fields = ((F.lit(f"_{index}"), column) for index, column in enumerate(columns))
    arguments = F.named_struct(*(part for field in fields for part in field))
    return F.arrow_udf(apply_to_slices, from_arrow_type(return_type))(arguments)


def apply_per_row(
    func: Callable, return_type: pa.DataType, *columns: ColumnOrName
) -> Column:
    """Apply ``func`` to each row's values, transferring the data in Arrow batches."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), return_type
        )

    return apply_per_batch(apply, return_type, *columns)


def apply_per_distinct_value(
    func: Callable, return_type: pa.DataType, column: ColumnOrName
) -> Column:
    """Like ``apply_per_row`` for one column, but call ``func`` once per distinct value in a slice."""

    def apply(array: pa.Array) -> pa.Array:
        encoded = array.dictionary_encode()
        results = pa.array(list(map(func, encoded.dictionary.to_pylist())), return_type)
        return results.take(encoded.indices)

    return apply_per_batch(apply, return_type, column)


def _iter_slices(rows: pa.Array) -> Iterator[pa.Array]:
    if len(rows) > 1 and rows.nbytes > SLICE_BYTES:
        yield from _iter_slices(rows[: len(rows) // 2])
        yield from _iter_slices(rows[len(rows) // 2 :])
    else:
        yield rows
