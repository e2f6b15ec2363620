"""Curation reports that show payer list maintainers what to review, add or tune."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.functions.aggregates import max_by_weight
from chargeloom.functions.payer_names import find_longest_match, squeeze
from chargeloom.payers.dictionary import PayerDictionary, dictionary_entries
from chargeloom.payers.forms import (
    count_normalized_names,
    count_spellings,
    with_normalized_name,
)
from chargeloom.payers.matching import (
    MATCH_THRESHOLD,
    match_spellings,
    with_candidates,
    with_rule_payer,
)
from chargeloom.scaling.checkpoints import checkpoint, checkpoint_and_measure
from chargeloom.scaling.components import components_from_memberships
from chargeloom.scaling.joins import join_lookup, join_unique, force_repartition
from chargeloom.session import create_local_df

# Manual review label for a payer that is not on the canonical list.
UNLISTED = "other"

SWEEP_THRESHOLDS = range(50, 101, 5)

# In shorter names, a one-character difference is more likely a different payer than a typo.
MIN_TYPO_LENGTH = 6

_DIGEST_LENGTH = 32


def build_review_queue(
    charges: DataFrame, dictionary: PayerDictionary, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return normalized names with no match or a tied best match, with counts and an example."""
    names_without_rule = with_rule_payer(
        _summarize_normalized_names(charges), dictionary
    ).where("payer_norm != '' AND rule_payer IS NULL")
    best, runner_up = (F.get("candidates", index) for index in (0, 1))
    is_unmatched = F.isnull(best) | (best["score"] < threshold)
    reason = F.when(is_unmatched, "unmatched").when(
        best["score"] == runner_up["score"], "tied"
    )
    return (
        with_candidates(names_without_rule, dictionary, floor=0)
        .select(
            "payer_norm",
            reason.alias("reason"),
            "charge_rows",
            "file_count",
            "spellings",
            "example",
            best["display_name"].alias("nearest_payer"),
            best["score"].cast("int").alias("nearest_score"),
        )
        .where("reason IS NOT NULL")
    )


def sweep_thresholds(
    charges: DataFrame,
    reviews: DataFrame,
    dictionary: PayerDictionary,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """For each threshold, count matched charges and compute precision and recall on manual reviews.

    Each spelling is scored once, at the lowest threshold, and that score is reused for the others.
    """
    labelled = reviews.where("reviewed_payer IS NOT NULL").select(
        "payer_name", "reviewed_payer"
    )
    spelling_counts = (
        labelled.unionByName(
            charges.select("payer_name").dropna(), allowMissingColumns=True
        )
        .groupBy("payer_name", "reviewed_payer")
        .count()
    )
    label = F.col("reviewed_payer")
    is_matched = (F.col("matched_by") != "none") & (
        F.col("match_score") >= F.col("threshold")
    )
    conditions = {
        "matched_rows": is_matched & F.isnull(label),
        "matched_reviews": is_matched & F.isnotnull(label),
        "correct_reviews": is_matched & (label == F.col("payer_canonical")),
        "listed_reviews": label != UNLISTED,
    }
    totals = (
        match_spellings(spelling_counts, dictionary, min(thresholds))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in conditions.items()
            )
        )
    )
    quality_metrics = {
        "match_precision": F.try_divide("correct_reviews", "matched_reviews"),
        "match_recall": F.try_divide("correct_reviews", "listed_reviews"),
    }
    thresholds_df = create_local_df(
        charges.sparkSession, zip(thresholds), "threshold INT"
    )
    filled_totals = thresholds_df.join(totals, "threshold", "left").fillna(0)
    return filled_totals.withColumns(quality_metrics).drop("listed_reviews")


def audit_lists(
    charges: DataFrame, canonical_payers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each canonical and rule entry with its matched ``charge_rows`` and any ``finding``.

    The finding is the first that applies: 'conflicting' (entries with this normalized name map to
    different payers), 'unlisted_payer' (the rule's payer is not canonical) or 'unused'.
    """
    dictionary = PayerDictionary.from_tables(canonical_payers, rules)
    spellings = charges.where("payer_name IS NOT NULL").groupBy("payer_name").count()
    usage = (
        match_spellings(spellings, dictionary)
        .where("matched_by != 'none'")
        .groupBy(
            F.expr("IF(matched_by = 'rule', 'rule', 'canon') AS kind"),
            F.expr("IF(matched_by = 'rule', payer_norm, payer_canonical) AS entry"),
        )
        .agg(F.sum("count").alias("charge_rows"))
    )
    is_canonical = F.col("display_name").isin(
        [payer.display_name for payer in dictionary.payers]
    )
    finding = (
        F.when(F.col("payers_named") > 1, "conflicting")
        .when(~is_canonical, "unlisted_payer")
        .when(F.isnull("charge_rows"), "unused")
    )
    return (
        dictionary_entries(
            canonical_payers,
            rules,
            F.count_distinct("display_name").alias("payers_named"),
        )
        .withColumn("entry", F.expr("IF(kind = 'rule', payer_norm, display_name)"))
        .join(usage, ["kind", "entry"], "left")
        .select(
            "kind",
            "payer_norm",
            "display_name",
            F.zeroifnull("charge_rows").alias("charge_rows"),
            finding.alias("finding"),
        )
    )


def bucket_plans(charges: DataFrame, known_payers: Sequence[str]) -> DataFrame:
    """Assign each payer/plan pair a ``bucket``: the longest known payer in its compacted text."""
    name_cols = ["payer_name", "plan_name"]
    bucket = find_longest_match(F.concat(*map(squeeze, name_cols)), known_payers)
    pairs = charges.select(*name_cols).fillna("").groupBy(*name_cols).count()
    return pairs.select(
        *name_cols, bucket.alias("bucket"), F.col("count").alias("charge_rows")
    )


def cluster_typos(charges: DataFrame) -> DataFrame:
    """Cluster normalized names into connected components linked by single-character edits."""
    name_counts = count_normalized_names(charges).where("payer_norm != ''")
    item_id = F.monotonically_increasing_id()
    names = checkpoint(
        force_repartition(name_counts, "payer_norm").withColumn("item", item_id)
    )
    names_with_root = join_unique(
        names, components_from_memberships(_wildcard_patterns(names)), ["item"], "left"
    )
    members = checkpoint(
        names_with_root.selectExpr(*name_counts.columns, "coalesce(root, item) AS root")
    )
    clusters = members.groupBy("root").agg(
        max_by_weight("payer_norm", "charge_rows").alias("cluster_norm"),
        F.count("*").alias("cluster_forms"),
        F.sum("charge_rows").alias("cluster_rows"),
    )
    return join_lookup(members, checkpoint_and_measure(clusters), ["root"]).drop("root")


def _summarize_normalized_names(charges: DataFrame) -> DataFrame:
    """Return row, file and spelling counts and the most frequent spelling per normalized name."""
    spelling_stats = (
        count_spellings(charges)
        .groupBy("payer_norm")
        .agg(
            F.sum("charge_rows").alias("charge_rows"),
            F.count("*").alias("spellings"),
            max_by_weight("payer_name", "charge_rows").alias("example"),
        )
    )
    file_counts = (
        with_normalized_name(charges.select("payer_name", "source_file").distinct())
        .groupBy("payer_norm")
        .agg(F.count_distinct("source_file").alias("file_count"))
    )
    return join_unique(spelling_stats, file_counts, ["payer_norm"])


def _wildcard_patterns(normalized_names: DataFrame) -> DataFrame:
    """Return each name's ``item`` id with a ``link`` key for each of its single-wildcard patterns.

    Two names have edit distance 1 if and only if substituting or inserting one wildcard makes them
    equal. Grouping by pattern therefore finds the links without pairwise comparisons.
    """
    length = F.length("payer_norm")
    pattern = F.overlay("payer_norm", F.lit("?"), "place", "covered")
    link_key = F.when(F.length(pattern) <= _DIGEST_LENGTH, pattern).otherwise(
        F.md5(pattern)
    )
    return (
        normalized_names.where(length >= MIN_TYPO_LENGTH)
        .withColumn("covered", F.explode(F.lit([0, 1])))
        .withColumn(
            "place", F.explode(F.sequence(F.lit(1), length + 1 - F.col("covered")))
        )
        .select("item", link_key.alias("link"))
    )
