"""Helpers for reading tables as lists of dicts, and text normalization rules shared by all jobs."""

from functools import cache

import pyarrow.parquet as pq
import regex

from tests.brute_force.names import NULL_MARKERS


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def trim(text):
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


@cache
def clean(text):
    return (
        None
        if text is None or trim(text).lower() in ("", "nan", "none")
        else trim(text)
    )


def cell_value(cell):
    return None if not trim(cell) or cell in NULL_MARKERS else cell


def nulls_first_key(values):
    return [(value is not None, value or "") for value in values]


def name_variants(name):
    """Yield ``name``, then variants with __1, __2 and so on inserted before the last dot."""
    yield name
    stem, _, extension = name.rpartition(".")
    suffix = 1
    while True:
        yield f"{stem}__{suffix}.{extension}"
        suffix += 1
