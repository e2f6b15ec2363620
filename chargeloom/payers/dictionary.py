"""Canonical payers and explicit mapping rules, keyed by normalized name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeloom.functions.payer_names import normalize_name, title_case
from chargeloom.functions.token_similarity import StandardPayer
from chargeloom.payers.forms import count_normalized_names
from chargeloom.scaling.checkpoints import Measured, checkpoint_and_measure
from chargeloom.session import create_local_df
from chargeloom.sources.tables import SCHEMAS, InputTables, collect_lookup_rows

DERIVED_LIST_SIZE = 200


@dataclass(frozen=True)
class PayerDictionary:
    """Canonical payers for fuzzy matching, and rules that map normalized names to payers.

    ``payers`` is sent to every task, so ``from_tables`` enforces a size limit. ``rules``, a table
    of ``payer_norm`` and ``rule_payer``, is applied with a join and can be any size.
    """

    payers: Sequence[StandardPayer]
    rules: Measured

    @classmethod
    def from_tables(
        cls, canonical_payers: DataFrame, rules: DataFrame | None = None
    ) -> "PayerDictionary":
        """Build a dictionary from tables with the ``payer_canon`` and ``payer_rules`` schemas."""
        entries = checkpoint_and_measure(dictionary_entries(canonical_payers, rules))
        canonical_entries, rule_entries = (
            entries.frame.where(F.col("kind") == kind) for kind in ("canon", "rule")
        )
        payers = canonical_entries.select("entry_no", "payer_norm", "display_name")
        return cls(
            sorted(StandardPayer(*payer) for payer in collect_lookup_rows(payers)),
            entries.narrowed(
                rule_entries.selectExpr("payer_norm", "display_name AS rule_payer")
            ),
        )


def load_dictionary(tables: InputTables) -> PayerDictionary:
    """Load the dictionary from the ``payer_canon`` and ``payer_rules`` input tables."""
    return PayerDictionary.from_tables(tables["payer_canon"], tables["payer_rules"])


def build_canonical_table(
    spark: SparkSession, display_names: Sequence[str]
) -> DataFrame:
    """Build a ``payer_canon`` DataFrame from canonical names, given highest priority first."""
    return create_local_df(spark, enumerate(display_names, 1), SCHEMAS["payer_canon"])


def build_rules_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build a ``payer_rules`` DataFrame from a mapping of spellings to payers."""
    numbered_rules = ((rule_no, *rule) for rule_no, rule in enumerate(rules.items(), 1))
    return create_local_df(spark, numbered_rules, SCHEMAS["payer_rules"])


def dictionary_entries(
    canonical_payers: DataFrame, rules: DataFrame | None, *aggregates: Column
) -> DataFrame:
    """Deduplicate entries by ``kind`` ('canon' or 'rule') and normalized name, adding ``aggregates``.

    Duplicates take the display name of the last entry and the position of the first.
    A derived list supplies its own normalized names.
    """
    spelling_col = (
        "payer_norm" if "payer_norm" in canonical_payers.columns else "display_name"
    )
    entries = canonical_payers.select(
        F.lit("canon"), "list_no", spelling_col, "display_name"
    )
    if rules is not None:
        entries = entries.union(
            rules.select(F.lit("rule"), "rule_no", "spelling", "display_name")
        )
    return (
        entries.toDF("kind", "number", "spelling", "display_name")
        .groupBy("kind", normalize_name("spelling").alias("payer_norm"))
        .agg(
            F.max_by("display_name", "number").alias("display_name"),
            F.min("number").cast("bigint").alias("entry_no"),
            F.count("*").alias("entries"),
            *aggregates,
        )
    )


def derive_canonical_list(
    charges: DataFrame, size: int = DERIVED_LIST_SIZE
) -> DataFrame:
    """Derive a canonical list from the ``size`` most frequent normalized names, minus the empty one."""
    top_names = (
        count_normalized_names(charges)
        .orderBy(F.desc("charge_rows"), "payer_norm")
        .limit(size)
    )
    sortable_entry = F.struct(-F.col("charge_rows"), "payer_norm", "charge_rows")
    return (
        top_names.where("payer_norm != ''")
        .select(
            F.posexplode(F.sort_array(F.collect_list(sortable_entry))).alias(
                "place", "form"
            )
        )
        .select(
            "form.payer_norm",
            (F.col("place") + 1).alias("list_no"),
            title_case("form.payer_norm").alias("display_name"),
            "form.charge_rows",
        )
    )
