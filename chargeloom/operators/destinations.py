"""Assign collision-free file names within each target folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.file_names import (
    add_number_suffix,
    extract_number_suffix,
    strip_number_suffix,
)
from chargeloom.scaling.numbering import with_row_number, running_total

_NAME_KEY = ["target_folder", "wanted_name"]


def assign_unique_names(
    requests: DataFrame, order_by: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Add a unique ``free_name`` to each row requesting ``wanted_name`` in ``target_folder``.

    Rows requesting the same name are sorted by ``order_by`` and assigned the name itself, then the
    suffixes ``__1``, ``__2`` and so on. Suffixed names explicitly requested by other rows are skipped,
    as are names in ``existing``, which has the columns ``target_folder`` and ``file_name``.

    The k-th free suffix is found without enumerating candidates: if the j-th used suffix is t, there
    are t - j + 1 free suffixes below it, so it shifts only the requests ranked after that count.
    """
    combined = requests.unionByName(
        _used_suffixes(requests, existing), allowMissingColumns=True
    )
    combined = combined.withColumn("_is_taken", F.isnotnull("_taken").cast("int"))
    ranked = with_row_number(
        combined, [*_NAME_KEY, "_is_taken"], ["_taken", *order_by], "_place"
    )
    rank = F.col("_place")
    with_sort_key = ranked.withColumn(
        "_turn", F.coalesce(F.col("_taken") - rank + 1, rank)
    )
    with_offsets = running_total(
        with_sort_key,
        _NAME_KEY,
        ["_turn", "_is_taken"],
        F.col("_is_taken"),
        "_displaced",
    )
    free_name = add_number_suffix(F.col("wanted_name"), rank - 1 + F.col("_displaced"))
    return with_offsets.where("_is_taken = 0").select(
        *requests.columns, free_name.alias("free_name")
    )


def _used_suffixes(requests: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return each name's unavailable suffixes as ``_taken``; 0 represents the unsuffixed name."""

    def split_suffix(df: DataFrame, name_col: str) -> DataFrame:
        return df.select(
            "target_folder",
            strip_number_suffix(name_col),
            extract_number_suffix(name_col),
        )

    used = split_suffix(requests, "wanted_name")
    if existing is not None:
        exact_names = existing.select("target_folder", "file_name", F.lit(0))
        used = used.union(split_suffix(existing, "file_name")).union(exact_names)
    return used.toDF(*_NAME_KEY, "_taken").where("_taken IS NOT NULL").distinct()
