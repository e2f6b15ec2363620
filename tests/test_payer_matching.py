"""Tests for the public payer name standardization API and its similarity scoring."""

import random
from dataclasses import replace

import pytest
from chargeloom.functions.token_similarity import StandardPayer
from chargeloom.payers.curation import MIN_TYPO_LENGTH, cluster_typos
from chargeloom.payers.dictionary import PayerDictionary, build_canonical_table
from chargeloom.payers.matching import with_candidates
from chargeloom.plans.exports import standardize_payer_names
from chargeloom.sources.csv_export import read_export
from chargeloom.sources.tables import MAX_LOOKUP_ROWS
from tests.brute_force.payers import normalize_payer_name, score
from tests.support import assert_same_rows, write_files

# All payer names here are fictional.
STANDARD_PAYERS = [
    "Elder",
    "Lakeland Aid",
    "NorthstarMutualCo",
    "Green Gate of Lakeland",
    "Corvin",
]
PAYER_RULES = {"nsm": "NorthstarMutualCo"}

KNOWN_MATCHES = [
    ("NSM", "nsm", "NorthstarMutualCo", 100),
    ("Corvin-PPO", "corvin ppo", "Corvin", 100),
    ("Northstar Healthcare", "northstar", None, 0),
    (
        "northstarmutualco_choice plus",
        "choice northstarmutualco plus",
        "NorthstarMutualCo",
        100,
    ),
    ("NorthstarMutualC", "northstarmutualc", "NorthstarMutualCo", 96),
    ("Elder Advantage Corvin", "advantage corvin elder", "Elder", 100),
    ("Green Gate Green", "gate green", "Green Gate of Lakeland", 100),
    ("Lakeland", "lakeland", "Lakeland Aid", 100),
    ("Vin-Cor", "cor vin", "Corvin", 92),
    ("Corvin Health Plan, Inc.", "corvin", "Corvin", 100),
    ("Wholly Different", "different wholly", None, 0),
    ("Aids Lakeland", "aids lakeland", "Lakeland Aid", 96),
    ("Corvinn", "corvinn", "Corvin", 92),
    ("The Plan", "", None, 0),
    (None, "", None, 0),
]


def names(spark, *payer_names):
    return spark.createDataFrame([(name,) for name in payer_names], "payer_name STRING")


def test_known_name_variants_match_expected_payers(spark):
    names_df = names(spark, *(match[0] for match in KNOWN_MATCHES))
    result_df = standardize_payer_names(
        spark, names_df, standard=STANDARD_PAYERS, rules=PAYER_RULES
    )
    assert_same_rows(result_df, KNOWN_MATCHES)


def test_standardizes_csv_with_custom_names_and_threshold(spark, tmp_path):
    write_files(
        tmp_path, {"in.csv": "code,Payer.Name\r\n007,Humna\r\n008,Other\r\n009,\r\n"}
    )
    standardize_payer_names(
        spark,
        f"{tmp_path}/in.csv",
        "Payer.Name",
        standard=["Humanna"],
        threshold=80,
        added_columns=("form", "the payer", "score"),
        replace=True,
        output=f"{tmp_path}/out",
    )

    exported_df = read_export(spark, f"{tmp_path}/out")
    assert exported_df.columns == ["code", "Payer.Name", "form", "the payer", "score"]
    assert_same_rows(
        exported_df,
        [
            ("007", "Humanna", "humna", "Humanna", "83"),
            ("008", "Other", "other", None, "0"),
            ("009", None, "", None, "0"),
        ],
    )


def test_applies_rules_beyond_lookup_limit_without_standard_list(spark):
    rules = {
        f"plan{number}": f"Payer {number}" for number in range(2 * MAX_LOOKUP_ROWS)
    }
    names_df = names(spark, "PLAN7 Inc", "X")
    result_df = standardize_payer_names(spark, names_df, standard=[], rules=rules)
    assert_same_rows(
        result_df, [("PLAN7 Inc", "plan7", "Payer 7", 100), ("X", "x", None, 0)]
    )


@pytest.mark.parametrize("standard", [None, ["Acme"]])
def test_rejects_input_without_payer_column(spark, standard):
    with pytest.raises(ValueError, match="insurer"):
        standardize_payer_names(
            spark, names(spark, "Acme"), "insurer", standard=standard
        )


@pytest.mark.parametrize("floor", [0, 50, 75, 90, 100])
def test_pruning_keeps_all_candidates_meeting_min_score(spark, floor):
    rng = random.Random(floor)
    texts = ("".join(rng.choices("aab𝒳é ", k=rng.randint(1, 14))) for _ in range(150))
    normalized_names = sorted({normalize_payer_name(text) for text in texts} - {""})
    payers = [
        StandardPayer(entry_no, name, name)
        for entry_no, name in enumerate(normalized_names[::3])
    ]
    candidates_df = with_candidates(
        spark.createDataFrame(
            [(name,) for name in normalized_names], "payer_norm STRING"
        ),
        replace(
            PayerDictionary.from_tables(build_canonical_table(spark, [])), payers=payers
        ),
        floor,
    )

    for row in candidates_df.collect():
        scores = sorted(
            (-score(row.payer_norm, payer.form), payer.entry_no) for payer in payers
        )
        expected = [
            (entry_no, float(-neg_score))
            for neg_score, entry_no in scores
            if -neg_score >= floor
        ]
        assert [
            (candidate.entry_no, candidate.score) for candidate in row.candidates
        ] == expected


def test_clusters_typos_transitively_across_name_lengths(spark):
    lengths = range(MIN_TYPO_LENGTH - 1, 50)
    clusters_df = cluster_typos(names(spark, *("x" * length for length in lengths)))
    assert_same_rows(
        clusters_df.select("cluster_norm", "cluster_forms").distinct(),
        [("x" * lengths[0], 1), ("x" * lengths[1], len(lengths) - 1)],
    )
