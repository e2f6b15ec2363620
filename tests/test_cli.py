"""End-to-end CLI tests, from the landing folder to a cleaned export."""

import uuid
from pathlib import Path

import pytest

from chargeloom.cli import main
from chargeloom.sources.csv_export import read_export
from chargeloom.sources.plain_files import get_current_output_path
from tests.sample_files import LONG_CSV, PREAMBLE, WIDE_CSV, wide_charges
from tests.support import assert_same_rows, write_files


def test_ingest_creates_schema_and_named_tables(spark, tmp_path):
    schema = f"cli_{uuid.uuid4().hex}"
    landing_dir = write_files(tmp_path / "in", {"a.csv": WIDE_CSV})
    ingest_args = [
        "--table",
        "rates",
        "--metadata-table",
        "hospitals",
        "--payer",
        "Harbor Blue",
    ]
    main(
        [
            "ingest",
            landing_dir,
            "--schema",
            schema,
            "--location",
            f"{tmp_path}/out",
            *ingest_args,
        ]
    )

    charges_df = spark.table(f"{schema}.rates").drop("file_id", "commit")
    assert_same_rows(charges_df, wide_charges("a.csv"))
    assert spark.table(f"{schema}.hospitals").first().hospital_name == "Gen Hospital"


def test_standardize_columns_filters_by_file_name_pattern(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"a.txt": LONG_CSV, "b.csv": LONG_CSV})
    main(
        [
            "standardize-columns",
            landing_dir,
            "--pattern",
            "*.txt",
            "--output",
            f"{tmp_path}/out",
        ]
    )

    (output_file,) = Path(get_current_output_path(f"{tmp_path}/out")).glob(
        "files/*/*/*"
    )
    assert output_file.parent.name == "a.txt"
    assert output_file.read_text().startswith(
        "description,code: 1,code_type: 1,payer_name,"
    )


def test_standardize_columns_optionally_cleans_values(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"a.csv": WIDE_CSV})
    main(
        [
            "standardize-columns",
            landing_dir,
            "--clean-values",
            "--output",
            f"{tmp_path}/out",
        ]
    )

    (output_file,) = Path(get_current_output_path(f"{tmp_path}/out")).glob(
        "files/*/a.csv/*"
    )
    assert ",12500.00,,4100.50,fee schedule,,45,100,900\n" in output_file.read_text()


def test_repaired_files_can_be_standardized_and_routed(spark, tmp_path):
    landing_dir = write_files(tmp_path / "in", {"a.csv": f"One more title\n{LONG_CSV}"})
    main(["repair", landing_dir, "--preamble", "3", "--output", f"{tmp_path}/repaired"])
    repaired_dir = f"{get_current_output_path(f'{tmp_path}/repaired')}/files"
    for command in ("standardize-columns", "route"):
        main(
            [
                command,
                repaired_dir,
                "--preamble",
                "0",
                "--output",
                f"{tmp_path}/{command}",
            ]
        )

    (output_file,) = tmp_path.glob("standardize-columns/*/files/*/*/*")
    assert output_file.read_text().startswith(
        "description,code: 1,code_type: 1,payer_name,"
    )
    assert len(output_file.read_text().splitlines()) == 4 and any(
        tmp_path.glob("route/*/long/*.csv")
    )


def test_failed_file_is_recovered_once_and_exported(spark, tmp_path, warehouse):
    landing_dir = write_files(tmp_path / "in", {"a.csv": PREAMBLE})
    archive_dir = write_files(tmp_path / "archive", {"2024/a.csv": LONG_CSV})
    table_args = ["--schema", warehouse.schema, "--table", "charges"]
    main(["ingest", landing_dir, *table_args])
    for attempt in range(2):
        main(
            [
                "recover",
                archive_dir,
                landing_dir,
                *table_args,
                "--output",
                f"{tmp_path}/reports{attempt}",
            ]
        )
        main(["ingest", landing_dir, *table_args])
    main(["export", *table_args, "--output", f"{tmp_path}/out"])

    assert (tmp_path / "in/a__1.csv").read_text() == LONG_CSV
    exported_df = read_export(spark, f"{tmp_path}/out")
    assert_same_rows(exported_df, [("Hip", "27130", "CPT", "Corvin Health Plan")])


@pytest.mark.parametrize(
    "command", [["load"], ["standardize-payers", "--output", "out"]]
)
def test_table_name_and_payer_lists_are_required(tmp_path, command):
    with pytest.raises(SystemExit):
        main([*command, str(tmp_path)])
