"""Test that each stage applies its filtering and that clean documents reach the packed output."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

CLEAN_DOCS = {
    n: f"{generate_text(n, 80)}\n{generate_text(n + 5000, 70)}"
    for n in range(1000, 1120)
}
NOTICE = generate_text(7000, 60)
QUESTION = generate_text(7001, 25)
BAD_DOCS = {
    **{n: generate_text(n, 100).upper().replace(" ", "!! ") for n in range(2000, 2030)},
    3000: CLEAN_DOCS[1000],
    3001: CLEAN_DOCS[1001].replace("\n", " ") + " The end.",
    3002: f"{generate_text(3002, 90)} {QUESTION}",
    3003: f"{generate_text(3003, 90)}\n{NOTICE}",
    3004: f"{NOTICE}\n{generate_text(3004, 90)}",
}


def write_tables(spark, folder, rows):
    docs = create_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text"), "kept": F.lit("mine")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = {
        "doc_id": list(CLEAN_DOCS),
        "quality": [1] * len(CLEAN_DOCS),
        "toxic": [0, None] * 60,
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), folder / "benchmark.parquet"
    )
    return docs


def test_each_stage_removes_expected_documents(spark, tmp_path):
    edge_cases = [
        doc for doc in EDGE_CASE_DOCUMENTS if doc[0] in (None, 9001, 9002, 9010)
    ]
    docs = write_tables(
        spark, tmp_path, [*CLEAN_DOCS.items(), *BAD_DOCS.items(), *edge_cases]
    )
    columns = docs.columns
    remaining_ids = {*CLEAN_DOCS, *BAD_DOCS}
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        rows_by_id = {row.doc_id: row[1:] for row in docs.collect()}
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        removed_by_stage.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= removed_by_stage[-1]

    assert removed_by_stage == [set(range(2000, 2030)), {3000}, {3001}, {3002}, set()]
    assert rows_by_id[3004] == (
        generate_text(3004, 90),
        len(generate_text(3004, 90)),
        "mine",
    )
    assert all(rows_by_id[doc_id][0] == text for doc_id, text in CLEAN_DOCS.items())


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
