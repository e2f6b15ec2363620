"""Helpers for adding result columns to DataFrames with arbitrary existing column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import quoted


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document and sorts by ``doc_id``, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, making Spark evaluate ``value`` once instead of per reference."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the named ``fields``."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of ``struct_col``, evaluating it once per row."""
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = (
        quoted(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*other_cols, fields)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``docs`` with ``results`` and add the struct fields returned by ``build_fields``.

    ``results`` must have at most one row per ``document``, which is a ``document_key``.
    ``build_fields`` receives that row as a struct, or null if there is no match.
    """
    key_col, result_col = (
        _unique_column_name(docs, base_name) for base_name in ("key", "finding")
    )
    keyed_results = results.select(
        F.col("document").alias(key_col), F.struct("*").alias(result_col)
    )
    # Unlike a sort-merge join, a shuffle hash join neither sorts nor spills the texts.
    joined = docs.withColumn(key_col, document_key()).join(
        keyed_results.hint("shuffle_hash"), key_col, "left"
    )
    return with_struct_fields(joined, build_fields(F.col(result_col))).drop(
        key_col, result_col
    )


def _unique_column_name(df: DataFrame, candidate: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
