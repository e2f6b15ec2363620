"""Queries that apply the corpus operators to whole tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.llm.decontamination import mark_contamination
from chargeloom.llm.html_extraction import extract_main_text
from chargeloom.llm.importance import select_by_importance
from chargeloom.llm.language import identify_languages, build_language_samples
from chargeloom.llm.licenses import scan_licenses, train_license_model
from chargeloom.llm.line_dedup import remove_repeated_lines
from chargeloom.llm.line_rules import clean_lines
from chargeloom.llm.near_duplicates import mark_near_duplicates
from chargeloom.llm.packing import packing_manifest
from chargeloom.llm.tables import read_table, high_quality_doc_ids


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a 1024-token sequence."""
    return packing_manifest(_read_documents(spark, sf_dir))


def select_quality_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag sampled rows."""
    target_ids = high_quality_doc_ids(spark, sf_dir)
    return select_by_importance(_read_documents(spark, sf_dir), target_ids).drop("text")


def find_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the words in each document that are covered by a 10-gram from a benchmark item."""
    marked = mark_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked.select(
        *("doc_id", "n_words", "n_hit", "n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        *("contaminated", "item_ids", "hit_spans"),
    )


def apply_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, text without failing lines, and ``kept`` flag."""
    cleaned = clean_lines(_read_documents(spark, sf_dir)).drop("text")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols = ["doc_id", *metric_cols, "base_failed", "kept"]
    return cleaned.select(*leading_cols, *cleaned.drop(*leading_cols).columns)


def find_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    docs = _read_documents(spark, sf_dir)
    return scan_licenses(docs, train_license_model(docs)).drop("text")


def predict_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on the 75% that are not ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_languages(
        docs, build_language_samples(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return remove_repeated_lines(_read_documents(spark, sf_dir))


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return mark_near_duplicates(_read_documents(spark, sf_dir)).drop("text")


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
