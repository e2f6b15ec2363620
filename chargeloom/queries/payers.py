"""Queries on payer names: normalization, matching and payer list maintenance."""

from pyspark.sql import DataFrame, SparkSession

from chargeloom.payers import curation, forms, matching
from chargeloom.payers.dictionary import (
    derive_canonical_list,
    dictionary_entries,
    load_dictionary,
)
from chargeloom.plans.exports import standardize_payer_names
from chargeloom.sources.tables import InputTables


def normalize_payer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each payer spelling, ignoring case, punctuation, stop words and word order."""
    charges = InputTables(spark, data_dir)["staged_charges"]
    return forms.count_spellings(charges.where("payer_name IS NOT NULL"))


def prepare_payer_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the canonical payers and rules by normalized name, resolving collisions."""
    tables = InputTables(spark, data_dir)
    return dictionary_entries(tables["payer_canon"], tables["payer_rules"])


def score_payer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token-set similarity of every normalized name to every canonical payer."""
    tables = InputTables(spark, data_dir)
    return matching.score_candidates(tables["staged_charges"], load_dictionary(tables))


def match_payer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each spelling to a canonical payer, with its score and match method (rule or fuzzy)."""
    tables = InputTables(spark, data_dir)
    spellings = matching.distinct_spellings(tables["staged_charges"])
    return matching.match_spellings(spellings, load_dictionary(tables))


def standardize_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each charge's code and payer, replacing the spelling with its canonical name."""
    tables = InputTables(spark, data_dir)
    return standardize_payer_names(
        spark,
        tables["staged_charges"].select("code", "payer_name"),
        standard=tables["payer_canon"],
        rules=tables["payer_rules"],
        replace=True,
    )


def derive_canonical_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a canonical payer list from the 200 most frequent normalized names."""
    return derive_canonical_list(InputTables(spark, data_dir)["staged_charges"])


def standardize_payers_derived_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each charge's payer to the most frequent normalized names when no list exists yet."""
    return standardize_payer_names(
        spark,
        InputTables(spark, data_dir)["staged_charges"].select("code", "payer_name"),
        added_columns=("payer_clean", "payer_match", "match_score"),
    )


def payer_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched and ambiguous normalized names for manual review."""
    tables = InputTables(spark, data_dir)
    return curation.build_review_queue(
        tables["staged_charges"], load_dictionary(tables)
    )


def payer_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure coverage and agreement with manual reviews at each match threshold."""
    tables = InputTables(spark, data_dir)
    return curation.sweep_thresholds(
        tables["staged_charges"], tables["payer_reviews"], load_dictionary(tables)
    )


def audit_payer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag canonical payers and rules that conflict, reference an unlisted payer or are unused."""
    tables = InputTables(spark, data_dir)
    charges = tables["staged_charges"]
    return curation.audit_lists(charges, tables["payer_canon"], tables["payer_rules"])


def bucket_payer_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each payer/plan pair by the longest known payer name it contains."""
    tables = InputTables(spark, data_dir)
    return curation.bucket_plans(tables["staged_charges"], tables.payer_prefixes())


def cluster_payer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster normalized names into connected components, linking names one typo apart."""
    return curation.cluster_typos(InputTables(spark, data_dir)["staged_charges"])


def approx_frequent_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the normalized names that account for at least 0.5% of charges."""
    return forms.frequent_normalized_names(
        InputTables(spark, data_dir)["staged_charges"]
    )
