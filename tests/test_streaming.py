"""Streaming jobs produce the same tables regardless of batching, restarts or replays."""

import os
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest

from chargeloom.payers.dictionary import PayerDictionary, build_canonical_table
from chargeloom.plans.gatekeeping import FileValidator
from chargeloom.sources import deliveries
from chargeloom.sources.commits import CommitLog
from chargeloom.sources.landing import LandingFolder
from chargeloom.streaming import charges, files, metadata
from chargeloom.streaming.runner import read_table_stream
from tests.awkward_tables import START, write_tables
from tests.sample_files import (
    LONG_CSV,
    make_charge,
)
from tests.support import assert_same_rows, write_files


def at(hours):
    return START + timedelta(hours=hours)


def make_loaded_charge(source_file, hours, **values):
    return {"source_file": source_file, "loaded_at": at(hours), **values}


def logged(source_file, hours, **values):
    return {"source_file": source_file, "logged_at": at(hours), **values}


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Run a stream and inject a failure after a batch is published but before it is checkpointed."""

    def run(start_query):
        original_publish = CommitLog.publish

        def publish_and_crash(commit_log, commit):
            original_publish(commit_log, commit)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "publish", publish_and_crash)
            with pytest.raises(Exception, match="made-up crash"):
                start_query().awaitTermination()

    return run


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows to a table as a new file and return a streaming DataFrame for that table."""
    batch_ids = iter(range(100))

    def append_rows(table, *rows):
        write_tables(tmp_path / f"wave{next(batch_ids)}", **{table: rows})
        return read_table_stream(spark, f"{tmp_path}/*/{table}.parquet", table)

    return append_rows


def test_watch_mode_validates_batch_with_only_an_empty_file(spark, tmp_path, warehouse):
    write_files(tmp_path, {"a.csv": LONG_CSV})
    validator = FileValidator(LandingFolder(spark, str(tmp_path)), warehouse)
    files.start_folder_job(validator).awaitTermination()

    Path(tmp_path, "empty.csv").touch()
    watch_query = files.start_folder_job(validator, watch=True)
    while not watch_query.lastProgress:
        assert not watch_query.awaitTermination(1)
    watch_query.stop()

    assert_same_rows(
        validator.verdicts.read().select("file_name", "status"),
        [("a.csv", "ready"), ("empty.csv", "failed")],
    )


def test_spelling_counts_include_late_rows_and_ignore_replays(
    warehouse, arrive, crash_after_publishing
):
    dictionary = PayerDictionary.from_tables(
        build_canonical_table(warehouse.spark, ["Acme"])
    )
    stream = arrive(
        "staged_charges",
        make_loaded_charge("a", 5, payer_name="ACME"),
        make_loaded_charge("a", 5),
    )
    start_query = partial(charges.start_spelling_table, stream, dictionary, warehouse)
    start_query().awaitTermination()
    assert_same_rows(
        warehouse.read("payer_spellings"), [("ACME", "Acme", 100, 1, at(5), at(5))]
    )

    arrive(
        "staged_charges",
        make_loaded_charge("b", -900, payer_name="ACME"),
        make_loaded_charge("b", 1, payer_name=""),
    )
    crash_after_publishing(start_query)
    start_query().awaitTermination()
    assert_same_rows(
        warehouse.read("payer_spellings"),
        [("ACME", "Acme", 100, 2, at(-900), at(5)), ("", None, 0, 1, at(1), at(1))],
    )


def test_daily_volume_counts_each_file_once(warehouse, arrive, crash_after_publishing):
    negotiated_fields = {"payer_name": "x", "standard_charge_negotiated_dollar": "$5"}
    stream = arrive(
        "staged_charges",
        make_loaded_charge("a", 0, **negotiated_fields),
        make_loaded_charge("a", 800),
    )
    start_query = partial(charges.start_load_volume, stream, warehouse)
    start_query().awaitTermination()
    arrive(
        "staged_charges",
        make_loaded_charge("a", 1),
        make_loaded_charge("b", 1, **negotiated_fields),
    )
    crash_after_publishing(start_query)
    start_query().awaitTermination()

    assert_same_rows(
        warehouse.read("load_volume"),
        [(date(2024, 9, 28), 3, 1, 2, 2), (date(2024, 11, 1), 1, 1, 0, 1)],
    )


def test_deduplicates_charges_across_restart(warehouse, arrive):
    first_batch = [
        make_loaded_charge("a", 0, code="1"),
        make_loaded_charge("a", 0, code="1"),
        make_loaded_charge("a", 0),
    ]
    second_batch = [
        make_loaded_charge("a", 9000, code="1"),
        make_loaded_charge("a", 1, code=""),
        make_loaded_charge("a", 1, modifiers="1"),
    ]
    for rows in (first_batch, second_batch):
        stream = arrive("staged_charges", *rows)
        query = charges.start_distinct_charges(stream, warehouse)
        query.awaitTermination()

    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    variants = ({}, {"code": "1"}, {"code": ""}, {"modifiers": "1"})
    assert_same_rows(
        warehouse.read("distinct_charges"),
        [make_charge(source_file="a", **values) for values in variants],
    )


def test_older_metadata_does_not_overwrite_newer_metadata(warehouse, arrive):
    first_batch = [logged("a", 5), logged("b", 5, hospital_name="B"), logged(None, 5)]
    second_batch = [
        logged("a", 1, hospital_name="Late"),
        logged("b", 5, hospital_name="b"),
    ]
    for rows in (first_batch, second_batch):
        stream = arrive("hospital_metadata", *rows)
        metadata.start_current_metadata(stream, warehouse).awaitTermination()

    assert_same_rows(
        warehouse.read("current_metadata").select(
            "source_file", "hospital_name", "logged_at"
        ),
        [("a", None, at(5)), ("b", "b", at(5))],
    )


def test_late_charges_clear_alert_only_if_loaded_by_deadline(warehouse, arrive):
    metadata_stream = arrive(
        "hospital_metadata", *(logged(name, 0) for name in "aabcd")
    )
    charges_stream = arrive(
        "staged_charges", make_loaded_charge("c", -1), make_loaded_charge("d", 0)
    )
    metadata.start_overdue_alerts(
        metadata_stream, charges_stream, warehouse
    ).awaitTermination()
    assert_same_rows(
        warehouse.read("overdue_files"), [(name, at(0), None) for name in "abc"]
    )

    arrive(
        "staged_charges",
        make_loaded_charge("a", 24),
        make_loaded_charge("b", 25),
        make_loaded_charge("b", 30),
    )
    metadata.start_overdue_alerts(
        metadata_stream, charges_stream, warehouse
    ).awaitTermination()
    assert_same_rows(
        warehouse.read("overdue_files"), [("b", at(0), at(25)), ("c", at(0), None)]
    )
