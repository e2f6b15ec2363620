"""Readers for the text tables, stored as ``<name>.parquet`` in a single directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def high_quality_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` values labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")
