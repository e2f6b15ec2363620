"""Tests that license detection generalizes to notices outside the training data."""

import numpy as np
import pytest

from chargeloom.llm.license_model import ngrams
from chargeloom.llm.licenses import scan_licenses, train_license_model
from chargeloom.llm.queries import find_document_licenses
from chargeloom.llm.tables import read_table
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_same_rows

# Synthetic notices and hard negatives, none of which appear in the training data.
UNSEEN_NOTICES = [
    (
        "This project is made available under the MIT License, see the file COPYING.",
        "MIT",
    ),
    (
        "PERMISSION IS HEREBY GRANTED, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in it.",
        "MIT",
    ),
    (
        f"{generate_text(1, 200)} Covered by the Apache License 2.0. {generate_text(2, 50)}",
        "Apache",
    ),
    ("Our code falls under the GNU General Public License v2 or later.", "GPL"),
    ("The library comes under the GNU Lesser General Public License.", "LGPL"),
    ("// SPDX-License-Identifier: AGPL-3.0-or-later", "AGPL"),
    ("Photos: Creative Commons Attribution-ShareAlike 3.0 Unported.", "CC-BY-SA"),
    ("Shared under CC BY-NC-SA 2.5 by the makers.", "CC-BY-NC"),
    ("Figures are published under CC BY 4.0.", "CC-BY"),
    ("© 2031 Example Press. All Rights Reserved", "proprietary"),
    ("Licensed under the Lantern Public License, version 7.", "unknown"),
    ("You need a license to fish in public waters.", "unknown"),
    ("The Apache live in the south-west.", "unknown"),
    ("Er kommt mit dem Zug.", "unknown"),
]

SAMPLE_NOTICES = {
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "GNU General Public License": "GPL",
    "MIT License": "MIT",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_license_model(read_table(spark, sample_dir, "documents"))


def test_classifies_unseen_notices_by_family_or_as_unknown(spark, model):
    docs_df = create_documents_df(spark, enumerate(text for text, _ in UNSEEN_NOTICES))
    assert_same_rows(
        scan_licenses(docs_df, model).select("text", "license"), UNSEEN_NOTICES
    )


def test_spark_probability_matches_fitted_model(spark, model):
    text = UNSEEN_NOTICES[0][0]
    ngram_weights = [
        model.weights[ngram] for ngram in ngrams(text) if ngram in model.weights
    ]
    odds = np.exp(np.sum([model.bias, *ngram_weights], axis=0))
    result = scan_licenses(create_documents_df(spark, [(1, text)]), model).first()
    assert result.probability == pytest.approx(odds.max() / (1 + odds.sum()))


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    text = (
        "Mozilla Public, or MPL.\nReleased under the MIT License.\nAll rights reserved."
    )
    result = scan_licenses(create_documents_df(spark, [(1, text)]), model).first()
    notices = [
        (notice.paragraph, notice.family, notice.confirmed) for notice in result.notices
    ]
    assert notices == [(0, "MPL", False), (1, "MIT", True), (2, "proprietary", True)]
    assert result.licenses == ["MIT", "proprietary"]


def test_edge_case_documents_have_unknown_license(spark, model):
    scanned_df = scan_licenses(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS), model
    ).drop("doc_id", "text")
    assert scanned_df.collect() == [("unknown", None, [], [])] * len(
        EDGE_CASE_DOCUMENTS
    )


def test_detects_sample_notices_without_python_udfs_or_shuffle(
    spark, sample_dir, sample_docs, capsys
):
    scanned_df = find_document_licenses(spark, sample_dir)
    actual = {row.doc_id: row.licenses for row in scanned_df.collect()}
    expected = {
        doc_id: [family for name, family in SAMPLE_NOTICES.items() if name in text]
        for doc_id, text in sample_docs
    }
    scanned_df.explain()
    plan = capsys.readouterr().out

    assert actual == expected and any(expected.values())
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Exchange")
    )
