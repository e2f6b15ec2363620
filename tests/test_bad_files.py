"""Tests that malformed files are reported without failing the run. Inputs are broken on purpose."""

import pytest
from pyspark.sql import functions as F

from chargeloom.operators import records
from chargeloom.plans import rewriting
from chargeloom.plans.gatekeeping import FileValidator
from chargeloom.plans.isolation import RECORD_BYTES_SETTING
from chargeloom.scaling.checkpoints import checkpoint
from chargeloom.sources.csv_export import read_export
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.plain_files import get_current_output_path
from tests.sample_files import LONG_CSV
from tests.support import assert_same_rows, settings, write_files

FILLER_ROWS = "".join(f"Item {number},1,RC,,,,1,,,,,,\n" for number in range(400))

# An unclosed quote extends the record to EOF. Cover a row without a code and a row that is loaded.
UNCLOSED_QUOTE_IN_UNUSED_ROW = f'{LONG_CSV}"Stray,1,CPT\n{FILLER_ROWS}'
UNCLOSED_QUOTE_IN_CHARGE_ROW = (
    LONG_CSV.partition("case rate")[0] + f'"case rate\n{FILLER_ROWS}'
)


@pytest.fixture(autouse=True)
def small_limits(spark):
    with settings(
        spark, {records.BLOCK_LINES_SETTING: "20", RECORD_BYTES_SETTING: "2000"}
    ):
        yield


@pytest.fixture
def little_memory(monkeypatch):
    """Simulate an out-of-memory error in any task that collects over 100 lines in one group."""
    original_ordered_lines = records.ordered_lines

    def ordered_lines_with_limit():
        oom_error = F.raise_error("made-up lack of memory")
        return F.when(F.count("*") <= 100, original_ordered_lines()).otherwise(
            oom_error
        )

    monkeypatch.setattr(records, "ordered_lines", ordered_lines_with_limit)


def test_quarantines_files_with_oversized_records(
    spark, tmp_path, warehouse, little_memory
):
    files = {
        "good.csv": LONG_CSV,
        "late.csv": UNCLOSED_QUOTE_IN_CHARGE_ROW,
        "early.csv": f'"{FILLER_ROWS}',
    }
    job = FileValidator(LandingFolder(spark, write_files(tmp_path, files)), warehouse)

    assert job.run() == {"ready": 1, "failed": 2}
    assert job.ready_records.read().count() == len(LONG_CSV.splitlines())
    reasons_df = job.quarantined().select(
        "file_name", F.col("reason").contains("lack of memory")
    )
    assert_same_rows(reasons_df, [("late.csv", True), ("early.csv", True)])
    assert job.run() == {"ready": 0, "failed": 0}


def test_oversized_record_does_not_block_rewriting_other_files(
    spark, tmp_path, little_memory
):
    landing_dir = write_files(
        tmp_path / "in",
        {"good.csv": LONG_CSV, "stray.csv": UNCLOSED_QUOTE_IN_CHARGE_ROW},
    )
    rewriting.write_repaired_files(
        LandingFolder(spark, landing_dir).read(), f"{tmp_path}/out"
    )

    report_df = read_export(
        spark, f"{get_current_output_path(f'{tmp_path}/out')}/report"
    )
    assert_same_rows(
        report_df.select("file_name", F.isnull("error")),
        [("good.csv", True), ("stray.csv", False)],
    )
