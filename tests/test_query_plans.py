"""Physical plan tests for column pruning, predicate pushdown, shuffles and repeated evaluation."""

import re

import pytest

from chargeloom.plans import exports
from chargeloom.queries import files, payers, prices
from chargeloom.scaling.checkpoints import GROUP_LIMIT_SETTING
from chargeloom.sources.tables import InputTables
from tests.support import settings

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    GROUP_LIMIT_SETTING: "5",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans(spark, plan_of, monkeypatch):
    """Return a function that captures a query's result plan followed by its checkpoint plans."""
    checkpoint_plans = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def explain_and_checkpoint(df):
        checkpoint_plans.append(plan_of(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    return lambda query: plan_of(query()) + "".join(checkpoint_plans)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def get_plan_operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def test_code_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    charges_df = InputTables(spark, sample_dir)["staged_charges"]
    plan = plan_of(
        exports.filter_by_codes(charges_df, ["1", "2"]).select(*exports.EXPORT_COLUMNS)
    )

    assert "PushedFilters: [In(code, [1,2])]" in plan
    assert get_scanned_columns(plan) == [set(exports.EXPORT_COLUMNS)]


def test_standardize_payers_does_not_shuffle_or_score_charges(
    spark, sample_dir, plan_of
):
    plan = plan_of(payers.standardize_payers(spark, sample_dir))

    assert get_scanned_columns(plan) == [{"code", "payer_name"}]
    assert not {"Exchange", "ArrowEvalPython"} & set(get_plan_operators(plan))


def test_price_statistics_read_four_columns_and_parse_each_price_once(
    spark, sample_dir, all_plans
):
    plan = all_plans(lambda: prices.price_stats_by_code_payer(spark, sample_dir))

    required_columns = {
        "source_file",
        "code",
        "payer_name",
        "standard_charge_negotiated_dollar",
    }
    assert [columns for columns in get_scanned_columns(plan) if "code" in columns] == [
        required_columns
    ]
    assert plan.count("regexp_extract_all(standard_charge") == 1


def test_unpivot_scans_and_parses_text_once(spark, sample_dir, plan_of):
    plan = plan_of(files.unpivot_payer_columns(spark, sample_dir))

    assert get_scanned_columns(plan) == [{"file_id", "line_no", "line_bytes"}]
    assert get_plan_operators(plan).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query", [files.detect_file_delimiter, prices.cheapest_hospitals_per_code]
)
def test_window_group_limit_is_applied_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, sample_dir)))
