"""Tests for queries on landed files, which must match a character-by-character reference parser."""

import pytest

from chargeloom.functions.file_names import ALL_FILES
from chargeloom.plans.run_summary import file_outcomes
from chargeloom.queries import files
from chargeloom.sources.landing import LandingFolder
from tests.sample_files import LONG_CSV, PREAMBLE, make_long_csv
from tests.support import assert_same_rows, write_files

QUERIES = [
    files.inventory_landed_files,
    files.detect_file_encoding,
    files.detect_file_delimiter,
    files.parse_file_records,
    files.preview_landed_files,
    files.check_preamble_shape,
    files.detect_header_record,
    files.map_metadata_keys,
    files.strip_preamble_and_repair,
    files.count_row_repairs,
    files.standardize_headers,
    files.standardize_file_columns,
    files.clean_cell_values,
    files.header_drift,
    files.normalize_layout_headers,
    files.fuzzy_match_headers,
    files.detect_payer_column_groups,
    files.map_charge_columns,
    files.split_payer_plan,
    files.unpivot_code_families,
    files.unpivot_payer_columns,
    files.count_load_drops,
    files.find_unmapped_columns,
    files.count_code_types,
    files.summarize_ingest_run,
]


def test_reports_reason_for_each_file_outcome(spark, tmp_path):
    contents = {
        "a.csv": LONG_CSV,
        "b.csv": make_long_csv(0),
        "c.csv": PREAMBLE,
        "d.json": LONG_CSV,
    }
    deliveries = LandingFolder(spark, write_files(tmp_path, contents), ALL_FILES).read()
    assert_same_rows(
        file_outcomes(deliveries, []).select("file_name", "outcome", "reason"),
        [
            ("a.csv", "loaded", "OK (metadata-table layout detected)"),
            ("b.csv", "no_charges", "No row has a CPT code and a standard charge"),
            ("c.csv", "failed", "Insufficient lines (2); need at least 3"),
            ("d.json", "ignored", "Not a CSV file"),
        ],
    )
