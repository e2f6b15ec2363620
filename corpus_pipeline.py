"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the text tables, and
processes the full output of the previous stage. All but the last preserve the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.columns import quoted
from chargeloom.llm.decontamination import mark_contamination
from chargeloom.llm.importance import select_by_importance
from chargeloom.llm.line_dedup import remove_repeated_lines
from chargeloom.llm.near_duplicates import mark_near_duplicates
from chargeloom.llm.packing import packing_manifest
from chargeloom.llm.tables import read_table, high_quality_doc_ids
from chargeloom.session import new_scratch_path


def keep_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling."""
    resampled = select_by_importance(
        _pack_extra_columns(docs), high_quality_doc_ids(spark, sf_dir)
    )
    return _unpack_extra_columns(resampled.where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines and drop documents that are left with too little text."""
    cleaned = _unpack_extra_columns(
        remove_repeated_lines(_pack_extra_columns(docs)).where("NOT exhausted"), docs
    )
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return _unpack_extra_columns(
        mark_near_duplicates(_pack_extra_columns(docs)).where("kept"), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    flagged = mark_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged.where("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the packing manifest that assigns every token a position in a training sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_quality_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to the shared folder."""
    folder = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns so stages cannot overwrite them."""
    extra_columns = F.struct(*map(quoted, docs.drop("text").columns))
    return docs.select("doc_id", "text", extra_columns.alias("others"))


def _unpack_extra_columns(packed_df: DataFrame, original_df: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(
        *map(quoted, original_df.columns)
    )
