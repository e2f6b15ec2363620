"""Test that every operator handles empty input and extra columns whose names clash with its own."""

import pytest
from pyspark.sql import functions as F

from chargeloom.llm.decontamination import mark_contamination
from chargeloom.llm.importance import select_by_importance
from chargeloom.llm.language import identify_languages
from chargeloom.llm.licenses import scan_licenses, train_license_model
from chargeloom.llm.line_dedup import remove_repeated_lines
from chargeloom.llm.line_rules import clean_lines
from chargeloom.llm.near_duplicates import mark_near_duplicates
from chargeloom.llm.token_trees import build_token_trees
from chargeloom.llm.tokens import Encoder
from chargeloom.session import run_concurrently
from tests.llm.corpus import create_documents_df, generate_text

OPERATORS = {
    "importance": lambda docs: select_by_importance(docs, docs),
    "contamination": lambda docs: mark_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "rules": clean_lines,
    "licenses": lambda docs: scan_licenses(docs, train_license_model(docs)),
    "language": lambda docs: identify_languages(docs, {"xx": generate_text(0, 50)}),
    "lines": remove_repeated_lines,
    "tokens": lambda docs: build_token_trees(docs, Encoder(docs.sparkSession)),
    "duplicates": mark_near_duplicates,
}

CONFLICTING_COLUMNS = (
    "KEPT n_words n_tokens score license removed key finding document member place size count "
    "held_out lines words shingle a.b"
).split()


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_and_empty_input(spark, name):
    # The last text is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 4L AS doc_id, CAST(X'61FF20C3' AS STRING) AS text")
    docs = create_documents_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(1, 60)), (3, None)]
    ).union(invalid_df)
    docs = docs.withColumns({column: F.lit("mine") for column in CONFLICTING_COLUMNS})
    result, empty_result = run_concurrently(
        spark,
        [lambda df=df: OPERATORS[name](df).toArrow() for df in (docs, docs.limit(0))],
    )

    names = [column.lower() for column in result.column_names]
    assert sorted(result["doc_id"].to_pylist()) == [1, 2, 3, 4]
    assert len(names) == len(set(names)) and {
        column.lower() for column in CONFLICTING_COLUMNS
    } <= set(names)
    assert all(
        result[column].to_pylist() == ["mine"] * 4 for column in CONFLICTING_COLUMNS[6:]
    )
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        result.column_names,
    )
