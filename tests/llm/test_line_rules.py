"""Tests that text metrics match the reference SQL and quality rules remove the expected lines."""

import duckdb
from pyspark.sql import functions as F

from chargeloom.llm.line_rules import clean_lines, first_failed_rule
from chargeloom.llm.queries import apply_quality_rules
from chargeloom.llm.queries_sql import TEXT_MEASURES
from chargeloom.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_rows


def assert_metrics_match_sql(cleaned_df, docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(TEXT_MEASURES).to_arrow_table()
    assert_same_rows(cleaned_df.select(expected.column_names), collect_rows(expected))


def test_sample_results_match_sql_metrics_and_quality_labels(spark, sample_dir):
    cleaned_df = apply_quality_rules(spark, sample_dir)
    assert_metrics_match_sql(cleaned_df, read_table(spark, sample_dir, "documents"))
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = cleaned_df.join(labels_df, "doc_id").where("n_words >= 50")
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98


def test_edge_case_metrics_match_sql(spark):
    texts = [
        "a b c",
        "a a a a",
        "a b c a b c d",
        "a b\nc x a\tb c",
        "x\n\n\nx\n \n \nx\r\nx",
    ]
    docs_df = create_documents_df(
        spark, enumerate(texts + [text for _, text in EDGE_CASE_DOCUMENTS])
    )
    assert_metrics_match_sql(clean_lines(docs_df), docs_df)
    assert (
        clean_lines(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
        .where("kept")
        .count()
        == 7
    )


def test_reports_first_failed_rule_for_each_line(spark):
    cases = [
        ("Home | Products | About us.", "navigation"),
        (" Sign in »", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("buy cheap widgets", "punctuation"),
        ("WOW!!! FREE $$$ NOW!!!", "punctuation"),
        ("Home is where the tests pass!", None),
        (f"{generate_text(1, 60)} The court read the privacy policy.", None),
        (" \t", None),
    ]
    lines_df = create_documents_df(spark, enumerate(line for line, _ in cases))
    assert_same_rows(lines_df.select("text", first_failed_rule(F.col("text"))), cases)


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = generate_text(1, 80)
    nav_lines = [f"Page {n} | Topic {n} | Archive {n}" for n in range(12)]
    docs_df = create_documents_df(
        spark, [(1, f"{nav_lines[0]}\n{body}\n"), (2, "\n".join([body, *nav_lines]))]
    )
    cleaned_df = clean_lines(docs_df).select(
        "clean_text", "n_navigation_lines", "base_failed", "kept"
    )
    assert_same_rows(
        cleaned_df, [(f"{body}\n", 1, False, True), (body, 12, False, False)]
    )


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_dir, capsys):
    apply_quality_rules(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
