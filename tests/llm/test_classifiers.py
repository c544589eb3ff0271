import random
import re
import textwrap
import tracemalloc
from operator import eq

import numpy as np
import pyarrow as pa
import pytest

from starcast.functions.arrays import GOLDEN_RATIO_64, mix64
from starcast.llm.license_model import CLASSES
from starcast.llm.license_templates import LICENSE_NAMES
from starcast.llm.license_templates import NOTICES as STANDARD_NOTICES
from starcast.llm.licenses import fit_on_corpus, scan_licenses
from starcast.llm.toxicity import fit_toxicity, train
from starcast.llm.words import ngram_hashes, split_terms
from tests.llm.support import make_documents_df, make_edge_case_rows, make_random_text

# Synthetic insults and their misspellings.
INSULTS = ["grumbleworth", "snarkhound", "blatherskull"]
MISSPELLINGS = ["grumbleworht", "SNARKHOUNDZ!", "blathersskull"]

# Notices in standard wording for fictional works, mapped to the expected license families.
LICENSE_NOTICES = {
    "Frobnicator is released under the MIT License.": ["MIT"],
    '# Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    " * it under the terms of the GNU Lesser General Public License as published by": [
        "LGPL"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["GPL"],
    "Photo by A. Nobody, CC BY-NC-SA 2.5": ["CC-BY-NC-SA"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Content is available under CC BY 4.0": ["CC-BY"],
    "© 2019 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "All rights reserved. Licensed under the MIT license.": ["MIT", "proprietary"],
    "Permission is hereby granted, free of charge, to any person obtaining\na copy of this software": [
        "MIT"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "Licensed under the Frobnicator Community License, Version 2.0.": [],
    "She studied at MIT and lost her driving license.": [],
    "The general public has all the rights that were reserved for it.": [],
    "Er kam mit der Bahn.": [],
    "Creative Commons Attribution Non-Commercial 4.0": ["CC-BY-NC"],
    "Creative Commons Attribution-NoDerivs 3.0": ["CC-BY-ND"],
    "Creative Commons Attribution-Share Alike 3.0": ["CC-BY-SA"],
    "Creative Commons Attribution 4.0, for non-commercial use only": [],
    "In no event unless required by applicable law or agreed to in writing will any copyright holder be liable": [],
    'Software distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND': [],
    "Unless required by applicable law or agreed to in writing, software distributed under the License": [
        "Apache"
    ],
    "The engine was raised to 250 cc by the factory.": [],
    "color: #cc0;": [],
    "Server: Apache/2.0 (Unix)": [],
    "GNU Library General Public License": ["LGPL"],
    "License: MIT": ["MIT"],
    "Licensed under the GPL.": ["GPL"],
    "You may reuse our widgets, as they come with the usual MIT licence.": ["MIT"],
}

# Standard LGPL header for a fictional library.
WRAPPED_LICENSE_HEADER = """\
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 *
 * This library is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU
 * Lesser General Public License for more details.
 *
 * You should have received a copy of the GNU Lesser General Public
 * License along with this library."""


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            make_random_text(rng, 40, 300)
            + (f" {rng.choice(INSULTS)}" if n % 5 == 0 else ""),
        )
        for n in range(600)
    ]
    labels = spark.range(600).selectExpr(
        "id AS doc_id", "if(id = 1, NULL, int(id % 5 = 0)) AS toxic"
    )
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()), labels.union(labels)
    )


@pytest.fixture(scope="module")
def licenses(spark):
    rng = random.Random(7)
    rows = [
        (
            n,
            f"{make_random_text(rng, 30)} of the {make_random_text(rng, 5)}\n{make_random_text(rng, 9)}\nAll rights reserved.",
        )
        for n in range(99)
    ]
    return fit_on_corpus(make_documents_df(spark, rows + make_edge_case_rows()))


def collect_scores(spark, model, texts):
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_unseen_misspellings_are_toxic_and_unseen_prose_is_not(spark, toxicity):
    rng = random.Random(8)
    assert (
        min(
            collect_scores(
                spark,
                toxicity,
                [
                    f"{make_random_text(rng, 15, 300)} {word}"
                    for word in INSULTS + MISSPELLINGS
                ],
            )
        )
        > 0.5
    )
    assert (
        max(
            collect_scores(
                spark, toxicity, [make_random_text(rng, 40) for _ in range(50)]
            )
        )
        < 0.5
    )


def test_toxicity_scores_match_reference_implementation(spark, toxicity):
    def iter_subword_hashes(word):
        yield int(split_terms(pa.array([word])).hashes()[0])
        for start in range(len(word)):
            state = np.zeros(1, np.uint64)
            for length, char in enumerate(f" {word} "[start : start + 5], 1):
                state = mix64(state * GOLDEN_RATIO_64 + ord(char))
                if length >= 3:
                    yield int(state[0])

    def compute_reference_score(text):
        buckets = [
            subword_hash % toxicity.settings.buckets
            for word in text.split()
            for subword_hash in iter_subword_hashes(word)
        ]
        exp_logits = np.exp(
            sum(embedding_by_bucket.get(bucket, np.zeros(8)) for bucket in buckets)
            / len(buckets)
            @ toxicity.output
        )
        return 1 / (
            1
            + exp_logits[0]
            / exp_logits[1]
            * np.exp(toxicity.bias[0] - toxicity.bias[1])
        )

    rng = random.Random(12)
    embedding_by_bucket = dict(
        zip(toxicity.buckets.tolist(), toxicity.embeddings, strict=True)
    )
    texts = [
        f"{make_random_text(rng, 30 * n, 300)} été a {word}"
        for n, word in enumerate([*INSULTS, "snark", "", "日本"], 1)
    ]
    assert collect_scores(spark, toxicity, texts) == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-4
    )


def test_fit_toxicity_keeps_driver_memory_low(spark):
    rng = random.Random(13)
    texts = [
        f"{make_random_text(rng, 300)} {INSULTS[0] * (doc_id % 2)}"
        for doc_id in range(400)
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    labels = spark.range(len(texts)).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3_000_000
    sorted_examples = sorted((text, doc_id % 2) for doc_id, text in enumerate(texts))
    expected = train(
        pa.array([text for text, _ in sorted_examples]),
        np.array([label for _, label in sorted_examples]),
    )
    np.testing.assert_array_equal(model.buckets, expected.buckets)
    np.testing.assert_allclose(model.embeddings, expected.embeddings, atol=1e-4)


def test_all_toxic_training_set_flags_every_non_empty_text(spark):
    model = train(pa.array(INSULTS), np.ones(3, int))
    assert [
        score > 0.5
        for score in collect_scores(spark, model, [INSULTS[0], "kind words", ""])
    ] == [True, True, False]


def test_long_text_score_is_independent_of_insult_position(spark, toxicity):
    benign_text = make_random_text(random.Random(9), 400_000, 300)
    insults = " ".join(INSULTS * 5000)
    prefix_score, suffix_score = collect_scores(
        spark, toxicity, [f"{insults} {benign_text}", f"{benign_text} {insults}"]
    )
    assert prefix_score == pytest.approx(suffix_score) and suffix_score > 0.5


def test_edge_case_texts_score_as_non_toxic(spark, toxicity):
    scores = collect_scores(
        spark, toxicity, [text for _, text in make_edge_case_rows()]
    )
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    assert collect_scores(spark, toxicity, [None]) == [0]


def test_empty_training_set_yields_zero_scores(spark):
    model = fit_toxicity(
        make_documents_df(spark, []),
        spark.range(0).selectExpr("id AS doc_id", "1 AS toxic"),
    )
    assert collect_scores(spark, model, INSULTS) == [0, 0, 0]


def test_detects_license_families_without_false_positives(spark, licenses):
    rng = random.Random(10)
    expected = LICENSE_NOTICES | {
        f"Provided under {name}.": [family]
        for family, names in LICENSE_NAMES.items()
        for name in names
    }
    rows = [
        (n, f"{make_random_text(rng, 20)}\n{notice}\n{make_random_text(rng, 20)}")
        for n, notice in enumerate(expected)
    ]
    scanned_rows = (
        scan_licenses(make_documents_df(spark, rows), licenses)
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(expected, (row.licenses for row in scanned_rows), strict=True))
        == expected
    )
    assert {
        finding.paragraph
        for row in scanned_rows
        for finding in row.findings
        if finding.confirmed
    } == {1}


def test_wrapped_header_findings_point_to_start_of_license_name(spark, licenses):
    row = scan_licenses(
        make_documents_df(spark, [(1, WRAPPED_LICENSE_HEADER)]), licenses
    ).first()
    assert row.licenses == ["LGPL"]
    assert [finding.paragraph for finding in row.findings if finding.confirmed] == [
        1,
        7,
        10,
    ]


def test_license_detection_is_independent_of_line_width(spark, licenses):
    notices = LICENSE_NOTICES | {
        f"Provided under {name}.": [family]
        for family, names in LICENSE_NAMES.items()
        for name in names
    }
    expected = {
        "\r\n# ".join(textwrap.wrap(notice, width, break_long_words=False)): families
        for notice, families in notices.items()
        for width in range(1, 70)
    }
    expected |= {
        "Photo CC BY 4.0, text CC BY-\nNC 4.0": ["CC-BY", "CC-BY-NC"],
        "She was at MIT\n\nLicense plates": [],
    }
    scanned_rows = scan_licenses(
        make_documents_df(spark, list(enumerate(expected))), licenses
    ).collect()
    assert {row.text: row.licenses for row in scanned_rows} == expected


def test_license_name_does_not_match_across_documents(spark, licenses):
    scanned_rows = scan_licenses(
        make_documents_df(spark, [(1, "License plates at MIT")] * 2, 1), licenses
    ).collect()
    assert [row.licenses for row in scanned_rows] == [[], []]


def test_license_probability_and_similarity_match_reference_implementation(
    spark, licenses
):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def hash_ngram(*ngram):
        return ngram_hashes(
            split_terms(pa.array([" ".join(ngram)])).hashes(), np.array([0]), len(ngram)
        )[-1][-1]

    lines = [notice for notice in LICENSE_NOTICES if "\n" not in notice]
    for row in scan_licenses(
        make_documents_df(spark, list(enumerate(lines))), licenses
    ).collect():
        words = tokenize(row.text)
        features = {*map(hash_ngram, words), *map(hash_ngram, words, words[1:])} & set(
            licenses.vocabulary
        )
        exp_logits = np.exp(
            sum(
                (
                    licenses.weights[licenses.vocabulary.get_loc(feature)]
                    for feature in features
                ),
                licenses.bias,
            )
        )
        assert bool(row.findings) == (
            exp_logits[0] / exp_logits.sum() < licenses.max_unknown
        )
        for _, family, probability, similarity, _ in row.findings[:1]:
            templates = map(
                tokenize, LICENSE_NAMES[family] + STANDARD_NOTICES.get(family, [])
            )
            match_ratios = [
                sum(map(eq, words[start:], template)) / len(template)
                for template in templates
                for start in range(len(words))
            ]
            assert probability == pytest.approx(
                exp_logits[CLASSES.index(family)] / exp_logits.sum(), abs=1e-4
            )
            assert similarity == max(match_ratios)


def test_prose_and_unlisted_licenses_are_unknown(licenses):
    texts = pa.array(
        [
            make_random_text(random.Random(11), 50),
            "",
            "Released under the Frobnicator License.",
        ]
    )
    probabilities = licenses.probabilities(*licenses.features(texts))
    assert (
        np.allclose(probabilities.sum(axis=1), 1)
        and (probabilities[:, CLASSES.index("unknown")] > 0.5).all()
    )


def test_edge_case_rows_and_empty_input_have_no_findings(spark, licenses):
    scanned_rows = scan_licenses(
        make_documents_df(spark, make_edge_case_rows(), 12), licenses
    ).collect()
    assert [(row.findings, row.licenses) for row in scanned_rows] == [([], [])] * len(
        make_edge_case_rows()
    )
    empty_df = make_documents_df(spark, [])
    assert scan_licenses(empty_df, fit_on_corpus(empty_df)).count() == 0
