"""Match payer spellings to canonical payers by explicit rules first, then token-set similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeloom.columns import quoted
from chargeloom.functions.evaluation import with_columns_once
from chargeloom.functions.token_similarity import rank_candidates
from chargeloom.payers.dictionary import PayerDictionary
from chargeloom.payers.forms import count_normalized_names, with_normalized_name
from chargeloom.scaling.checkpoints import checkpoint_and_measure
from chargeloom.scaling.joins import join_lookup, force_repartition

MATCH_THRESHOLD = 90
RULE_SCORE = 100
ADDED_COLUMNS = ("payer_norm", "payer_canonical", "match_score")
UNMATCHED = "(unmatched)"


def with_candidates(
    normalized_names: DataFrame, dictionary: PayerDictionary, floor: float
) -> DataFrame:
    """Add the ``candidates`` scoring at least ``floor`` for each ``payer_norm``, best first."""
    candidates = rank_candidates("payer_norm", dictionary.payers, floor)
    return with_columns_once(
        force_repartition(normalized_names, "payer_norm"), candidates=candidates
    )


def with_rule_payer(
    normalized_names: DataFrame, dictionary: PayerDictionary
) -> DataFrame:
    """Left join the rules on ``payer_norm`` to add ``rule_payer``, null if no rule matches."""
    return join_lookup(normalized_names, dictionary.rules, ["payer_norm"], "left")


def match_spellings(
    spellings: DataFrame,
    dictionary: PayerDictionary,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Add the three ``ADDED_COLUMNS`` and ``matched_by`` to rows with distinct ``payer_name``.

    A rule match scores 100. Otherwise the best candidate is used if it meets ``threshold``.
    """
    normalized_names = with_normalized_name(spellings)
    has_rule = F.isnotnull("rule_payer")
    best = F.when(F.col("payer_norm") != "", F.get("candidates", 0))
    score = F.when(has_rule, RULE_SCORE).otherwise(
        F.zeroifnull(best["score"].cast("int"))
    )
    matched_by = (
        F.when(has_rule, "rule").when(F.isnotnull(best), "fuzzy").otherwise("none")
    )
    fuzzy_input = F.when(has_rule, "").otherwise(F.col("payer_norm"))
    candidates = rank_candidates(fuzzy_input, dictionary.payers, threshold)
    joined = force_repartition(
        with_rule_payer(normalized_names, dictionary), "payer_norm"
    )
    return with_columns_once(joined, candidates=candidates).select(
        *normalized_names.columns,
        F.coalesce("rule_payer", best["display_name"]).alias("payer_canonical"),
        score.alias("match_score"),
        matched_by.alias("matched_by"),
    )


def score_candidates(charges: DataFrame, dictionary: PayerDictionary) -> DataFrame:
    """Score and rank every canonical payer for each non-empty normalized name."""
    normalized_names = count_normalized_names(charges).where("payer_norm != ''")
    return (
        with_candidates(normalized_names, dictionary, floor=0)
        .select("payer_norm", F.posexplode("candidates").alias("place", "candidate"))
        .selectExpr("payer_norm", "candidate.*", "place + 1 AS candidate_rank")
    )


def standardize_payer_column(
    df: DataFrame,
    dictionary: PayerDictionary,
    column: str = "payer_name",
    threshold: float = MATCH_THRESHOLD,
    added_columns: Sequence[str] = ADDED_COLUMNS,
    replace: bool = False,
) -> DataFrame:
    """Add the normalized name, canonical payer and match score as ``added_columns``.

    If ``replace`` is set, matched spellings in ``column`` are replaced with their canonical names.
    Matching runs once per distinct spelling, and no rows are added or dropped.
    """
    matches = checkpoint_and_measure(
        match_spellings(count_spellings(df, column), dictionary, threshold).select(
            F.col("payer_name").alias("_spelling"),
            F.struct(*ADDED_COLUMNS, "count").alias("_match"),
        )
    )
    normalized_col, canonical_col, score_col = added_columns
    output_cols = {
        normalized_col: F.coalesce("_match.payer_norm", F.lit("")),
        canonical_col: F.col("_match.payer_canonical"),
        score_col: F.zeroifnull("_match.match_score"),
    }
    if replace:
        output_cols[column] = F.coalesce("_match.payer_canonical", "_spelling")
    keyed = df.withColumn("_spelling", F.col(quoted(column)).cast("string"))
    key_counts = matches.frame.select("_spelling", "_match.count")
    matched = join_lookup(keyed, matches, ["_spelling"], "left", key_counts)
    return matched.withColumns(output_cols).drop("_spelling", "_match")


def with_canonical_payer(
    df: DataFrame, charges: DataFrame, dictionary: PayerDictionary
) -> DataFrame:
    """Add ``payer_canonical`` and ``payer``, a copy with nulls replaced by '(unmatched)'.

    ``df`` must be derived from ``charges``. Spellings are read from ``charges`` because scanning
    that single column is cheaper.
    """
    matched = match_spellings(count_spellings(charges), dictionary)
    matches = checkpoint_and_measure(
        matched.select("payer_name", "payer_canonical", "count")
    )
    payer_lookup = matches.narrowed(matches.frame.drop("count").dropna())
    return join_lookup(
        df, payer_lookup, ["payer_name"], "left", matches.frame
    ).withColumn("payer", F.coalesce("payer_canonical", F.lit(UNMATCHED)))


def count_spellings(df: DataFrame, column: str = "payer_name") -> DataFrame:
    """Count rows per value of ``column``, including null, as ``payer_name`` and ``count``."""
    return select_payer_column(df, column).groupBy("payer_name").count()


def distinct_spellings(df: DataFrame, column: str = "payer_name") -> DataFrame:
    """Return the distinct non-null values of ``column`` as ``payer_name``."""
    return select_payer_column(df, column).where("payer_name IS NOT NULL").distinct()


def select_payer_column(df: DataFrame, column: str) -> DataFrame:
    """Select ``column`` as ``payer_name``, raising ``ValueError`` if it is missing."""
    if column not in df.columns:
        raise ValueError(f"There is no payer column {column!r} among {df.columns}.")
    return df.select(F.col(quoted(column)).cast("string").alias("payer_name"))
