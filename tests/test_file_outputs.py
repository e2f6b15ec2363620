"""Tests for jobs that write files: routing, rewriting, exports and reports."""

import csv
import gzip
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from chargeloom.plans import exports, recovery, rewriting
from chargeloom.plans.routing import route_by_layout
from chargeloom.sources.archive import Archive
from chargeloom.sources.csv_export import read_export, write_export
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.plain_files import get_current_output_path
from chargeloom.sources.tables import InputTables
from tests.awkward_tables import START, write_tables
from tests.sample_files import LONG_CSV, PREAMBLE
from tests.support import assert_same_rows, write_files

ROUTE_COLUMNS = (
    "file_id",
    "layout",
    "payer_groups",
    "payer_fields",
    "max_code",
    "destination",
)
RECOVERY_TABLES = (
    "hospital_metadata",
    "staged_charges",
    "archive_files",
    "landed_files",
)


def test_dry_run_plans_routes_without_writing(spark, tmp_path):
    landing_dir = write_files(
        tmp_path / "in", {"a.csv": LONG_CSV, "b/a.csv": LONG_CSV, "a__1.csv": LONG_CSV}
    )
    routes_df = route_by_layout(
        LandingFolder(spark, landing_dir), f"{tmp_path}/out", dry_run=True
    )

    destinations = [("long/a.csv",), ("long/a__1.csv",), ("long/a__2.csv",)]
    assert_same_rows(routes_df.select("destination"), destinations)
    assert not (tmp_path / "out").exists()


def test_unwritable_file_is_skipped_and_reported(spark, tmp_path):
    contents = {
        "good.csv": LONG_CSV + "short,row",
        "x" * 300 + ".csv": LONG_CSV,
        "failed.csv": PREAMBLE,
    }
    data_dir = write_tables(
        tmp_path / "tables",
        landed_files=[
            (file_id, "in", name, START) for file_id, name in enumerate(contents)
        ],
        file_lines=[
            (file_id, line_no, line.encode())
            for file_id, text in enumerate(contents.values())
            for line_no, line in enumerate(text.splitlines())
        ],
    )
    rewriting.write_repaired_files(
        InputTables(spark, data_dir).deliveries(), f"{tmp_path}/out"
    )

    output_dir = get_current_output_path(f"{tmp_path}/out")
    good, unwritable, failed = (
        read_export(spark, f"{output_dir}/report").orderBy("file_id").collect()
    )
    assert (good.data_rows, good.repaired_rows, good.error) == ("4", "1", None)
    output_file = Path(output_dir, "files/0/good.csv/part-000000.csv")
    assert output_file.read_text().endswith("short,row" + "," * 11 + "\n")
    assert "too long" in unwritable.error
    assert failed.error == "Insufficient lines (2); need at least 3"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_export_round_trips_values_and_overwrites_previous_export(
    spark, tmp_path, compression
):
    values = [
        None,
        "",
        " a ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "\r",
        "a\r\n",
        "#",
        "﻿",
        "\0",
        "𝒳,",
    ]
    rows = [(left, right) for left in values for right in values]
    write_export(
        spark.createDataFrame([("old", "row")], "a STRING, b STRING"), str(tmp_path)
    )
    output_dir = write_export(
        spark.createDataFrame(rows, "a STRING, b STRING"), str(tmp_path), compression
    )

    assert_same_rows(read_export(spark, str(tmp_path)), rows)
    for part_file in Path(output_dir).glob("part-*"):
        data = (
            gzip.decompress(part_file.read_bytes())
            if compression == "gzip"
            else part_file.read_bytes()
        )
        assert data.startswith(b"a,b\n")


def test_spark_csv_reader_returns_no_duplicates_after_repeated_export(spark, tmp_path):
    for _ in range(2):
        write_export(spark.range(2001), str(tmp_path))
    assert spark.read.csv(str(tmp_path), header=True).count() == 2001


def test_no_recovery_report_is_written_when_nothing_is_missing(
    spark, empty_dir, tmp_path
):
    tables = InputTables(spark, empty_dir)
    recovery.report_missing_files(
        *(tables[name] for name in RECOVERY_TABLES), str(tmp_path)
    )
    assert not any(tmp_path.iterdir())


def test_restores_missing_files_unless_dry_run(spark, tmp_path):
    archive_dir = write_files(
        tmp_path / "archive", {"x/A.CSV": LONG_CSV, "y/a.csv": "", "b.csv": LONG_CSV}
    )
    # Copying b.csv fails because a directory already exists at the destination path.
    landing_dir = write_files(tmp_path / "in", {"A.CSV": "", "b.csv/other.txt": ""})
    metadata_df = spark.createDataFrame(
        zip(["a.csv", "b.csv", "c.csv", "d.csv"]), ["source_file"]
    )
    charges_df = metadata_df.where("source_file = 'd.csv'")
    archive = Archive.at(spark, archive_dir)
    restore = partial(
        recovery.restore_missing_files, metadata_df, charges_df, archive, landing_dir
    )

    restore(f"{tmp_path}/reports", dry_run=True)
    assert not (tmp_path / "in/A__1.CSV").exists()
    assert_same_rows(
        restore(f"{tmp_path}/reports").select("status", "path", F.isnotnull("error")),
        [
            ("copied", "A__1.CSV", False),
            ("error", "b.csv", True),
            ("missing", "c.csv", False),
        ],
    )
    assert (tmp_path / "in/A__1.CSV").read_text() == LONG_CSV


def test_move_restores_file_for_each_request_and_removes_it_from_archive(
    spark, tmp_path
):
    archive = Archive.at(
        spark, write_files(tmp_path / "archive", {"a.csv": LONG_CSV, "b.csv": LONG_CSV})
    )
    landing_dir = write_files(tmp_path / "in", {"other.txt": ""})
    metadata_df = spark.createDataFrame(zip(["a.csv", "a.csv"]), ["source_file"])
    recovery.restore_missing_files(
        metadata_df,
        metadata_df.limit(0),
        archive,
        landing_dir,
        f"{tmp_path}/reports",
        move=True,
    )

    assert [path.read_text() for path in tmp_path.glob("in/a*.csv")] == [
        LONG_CSV,
        LONG_CSV,
    ]
    assert [path.name for path in tmp_path.glob("archive/*")] == ["b.csv"]


def test_skipped_archive_paths_are_reported(spark, tmp_path):
    paths = [("b/x.csv", 1), ("a/X.CSV", 2), ("y.csv", 3), ("c/x.txt", 4)]
    archive_df = spark.createDataFrame(paths, "file_path STRING, size_bytes BIGINT")
    recovery.report_archive_index(archive_df, str(tmp_path))

    (report_dir,) = tmp_path.iterdir()
    assert_same_rows(
        read_export(spark, str(report_dir)), [("x.csv", "b/x.csv", "1", "a/X.CSV")]
    )
