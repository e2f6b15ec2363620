"""Tests for record parsing with arbitrary text, delimiters and block boundaries."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chargeloom.functions import delimited
from chargeloom.functions.block_readers import split_rows
from chargeloom.functions.delimited import CELL_END, CP1252, RECORD_END, UTF_8
from chargeloom.operators.records import BLOCK_LINES_SETTING
from chargeloom.queries.files import parse_file_records
from tests import support
from tests.awkward_tables import START, write_tables
from tests.brute_force import delivery
from tests.brute_force import files as expected

TRICKY_CHARACTERS = '""",,;|\t\n\n\r \xa0\\aé\0'


@settings(max_examples=2000, database=None, deadline=None)
@given(st.text(TRICKY_CHARACTERS, max_size=30), st.sampled_from(",\t;|"))
def test_records_match_reference_parser(text, delimiter):
    records = delimited.mark_boundaries(text.encode(), delimiter.encode())[0].split(
        RECORD_END
    )
    actual = [
        (
            delimited.line_count(record),
            [cell.decode() for cell in record.split(CELL_END)],
        )
        for record in records
    ]
    assert actual == delivery.read_records(text, delimiter)


@pytest.mark.parametrize(
    ("text", "is_open"),
    [
        (b'a,"b', True),
        (b'"a""', True),
        (b'"a"', False),
        (b'3" probe', False),
        (b"", False),
    ],
)
def test_only_unclosed_quoted_cell_leaves_record_open(text, is_open):
    assert delimited.mark_boundaries(text, b",")[1] == is_open


@pytest.mark.parametrize(
    ("width", "cells"),
    [
        (1, ["a;b;c"]),
        (2, ["a", "b;c"]),
        (3, ["a", "b", "c"]),
        (4, ["a", "b", "c", None]),
    ],
)
def test_split_rows_merges_or_pads_cells_to_match_width(spark, width, cells):
    block = {
        "data": b"a;b;c\n ;\na;b;c",
        "encoding": UTF_8,
        "has_bom": False,
        "delimiter": ";",
    }
    struct = F.struct(*(F.lit(value).alias(name) for name, value in block.items()))
    (rows,) = (
        spark.range(1).select(split_rows(struct, F.lit(width), cleaned=False)).first()
    )
    assert rows == [(3, True, cells)] * 2


def test_decoding_strips_only_bom_and_one_carriage_return_per_line():
    assert (
        delimited.to_utf8(b"\xef\xbb\xbfa\r\r\nb\r", UTF_8, has_bom=True) == b"a\r\nb"
    )
    assert (
        delimited.to_utf8(b"\xe9\x93\x81\xff", CP1252, has_bom=False).decode()
        == "é“\x81ÿ"
    )


@pytest.mark.parametrize("block_lines", ["1", "2", "7"])
def test_records_are_independent_of_block_boundaries(spark, tmp_path, block_lines):
    # Generate random text in which quoted cells span many lines.
    rng = random.Random(block_lines)
    texts = [
        "".join(rng.choices('"",\n\n\n a', k=rng.randrange(150))) for _ in range(400)
    ]
    data_dir = write_tables(
        tmp_path,
        landed_files=[(file_id, "in", "a.csv", START) for file_id in range(len(texts))],
        file_lines=[
            (file_id, line_no, line.encode())
            for file_id, text in enumerate(texts)
            for line_no, line in enumerate(text.split("\n"))
        ],
    )
    with support.settings(spark, {BLOCK_LINES_SETTING: block_lines}):
        records_df = parse_file_records(spark, data_dir)
    support.assert_same_rows(records_df, expected.parse_file_records(data_dir))
