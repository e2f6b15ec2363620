"""Tests for landing folder ingestion and warehouse tables."""

import codecs

import pytest
from pyspark.sql import functions as F
from chargeloom.plans.redelivery import ReplaceableCharges
from chargeloom.sources.file_systems import SPLIT_BYTES_SETTING
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.warehouse import KeyedTable, SnapshotTable
from tests.support import assert_same_rows, settings, write_files


@pytest.mark.parametrize("split_bytes", ["7", "900", "10000000"])
def test_read_preserves_bytes_and_line_order_across_split_sizes(
    spark, tmp_path, split_bytes
):
    lines = [b"%d\xff\r" % i * (i % 3 * 30) for i in range(1, 300)]
    contents = {
        "long.csv": lines,
        "bom.csv": [codecs.BOM_UTF8, b"x" * 70_000],
        "one.csv": [b"1"],
    }
    write_files(tmp_path, {name: b"\n".join(rows) for name, rows in contents.items()})
    write_files(
        tmp_path / "lf",
        {name: b"\n".join([*rows, b""]) for name, rows in contents.items()},
    )
    with settings(spark, {SPLIT_BYTES_SETTING: split_bytes}):
        deliveries = LandingFolder(spark, str(tmp_path)).read()
        actual_lines = sorted(deliveries.lines.collect())

    for file in deliveries.files.collect():
        file_lines = [line for line in actual_lines if line.file_id == file.file_id]
        assert [line.line_bytes for line in file_lines] == contents[file.file_name]
        assert (file.last_line_no, file.read_error) == (file_lines[-1].line_no, None)


def test_read_stores_only_leading_lines_of_selected_files(spark, tmp_path):
    write_files(tmp_path, {f"{i}/a.csv": "x\n" * 5000 for i in range(50)})
    folder = LandingFolder(spark, str(tmp_path))
    deliveries = folder.read(lambda files_df: files_df.where("folder = '7'"))

    assert folder.list_files().count() == 50
    assert deliveries.lines.count() == 5000 and deliveries.openings.count() < 20


def test_list_files_respects_patterns_and_recursive_options(spark, tmp_path):
    names = ["a+b 1%.csv", "B.TXT", "sub/ñ.csv", "sub/a.tsv", "_under.csv", "x.csv.gz"]
    path = write_files(tmp_path, dict.fromkeys(names, "x"))

    def get_file_listing(**options):
        return (
            LandingFolder(spark, path, **options)
            .list_files()
            .select("folder", "file_name")
        )

    assert_same_rows(
        get_file_listing(), [("", "a+b 1%.csv"), ("", "_under.csv"), ("sub", "ñ.csv")]
    )
    top_level_df = get_file_listing(patterns=("a*", "?.txt"), recursive=False)
    assert_same_rows(top_level_df, [("", name) for name in names[:2]])


def test_failed_replace_leaves_snapshot_table_unchanged(spark, warehouse):
    table = SnapshotTable(warehouse, "numbers", "id BIGINT")
    assert table.read().count() == 0
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stop here"):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop here'), id) AS id")
        )

    assert table.read().count() == warehouse.read("numbers").count() == 3


def test_keyed_table_update_writes_only_upserted_rows(spark, warehouse):
    table = KeyedTable(warehouse, "sizes", "id BIGINT, size INT", ["id"])
    table.update(spark.range(4).withColumn("size", F.lit(1)))
    table.update(spark.range(1).withColumn("size", F.lit(2)), emptied=spark.range(2))

    assert_same_rows(warehouse.read("sizes"), [(0, 2), (2, 1), (3, 1)])
    assert warehouse.read("sizes_changes").where("is_row").count() == 5
