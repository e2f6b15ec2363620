"""Tests for reprocessing files that produced no charges, from the landing folder or the archive."""

import pytest

from chargeloom.plans.backfill import backfill
from chargeloom.plans.redelivery import ReplaceableCharges
from chargeloom.sources.archive import Archive
from chargeloom.sources.tables import InputTables
from tests.awkward_tables import START, write_tables
from tests.sample_files import LONG_CSV, PREAMBLE
from tests.support import assert_same_rows, write_files

CSV_WITHOUT_PREAMBLE = LONG_CSV.removeprefix(PREAMBLE)


def test_backfill_is_idempotent_and_uses_first_logged_file_name(
    spark, tmp_path, warehouse
):
    file_names = [" A.csv", "a.csv", "b.csv", "c.csv", "d.csv", "E.CSV", None]
    data_dir = write_tables(
        tmp_path / "tables",
        hospital_metadata=[
            {"source_file": name, "logged_at": START} for name in file_names
        ],
        staged_charges=[{"source_file": "e.csv", "loaded_at": START}],
    )
    files = {
        "x/a.CSV": LONG_CSV,
        "b.csv": PREAMBLE,
        "c.csv": LONG_CSV.replace("CPT", "RC"),
        "e.csv": LONG_CSV,
    }
    archive = Archive.at(spark, write_files(tmp_path / "archive", files))
    tables = InputTables(spark, data_dir)
    target = ReplaceableCharges(warehouse)
    target.seed(tables["staged_charges"])

    unloadable = [
        ("b.csv", "failed", 0),
        ("c.csv", "no_charges", 0),
        ("d.csv", "missing", 0),
    ]
    for expected in ([(" A.csv", "loaded", 1), *unloadable], unloadable):
        outcomes_df = backfill(target, tables["hospital_metadata"], archive, [])
        assert_same_rows(
            outcomes_df.select("source_file", "outcome", "charge_rows"), expected
        )
    assert_same_rows(target.read().select("source_file"), [("e.csv",), (" A.csv",)])
