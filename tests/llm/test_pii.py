"""Tests for PII detection using exact rules and weak supervision.

All names, addresses, numbers and keys in this module are synthetic.
"""

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.label_model import estimate_reliabilities
from starcast.llm.pii import find_personal_data, fit_span_classifier, redact
from starcast.llm.pii_labelers import GIVEN_NAMES, LABELERS, SURNAMES, announced
from starcast.llm.pii_patterns import find_candidate_spans, find_rule_spans
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
UNLISTED_NAME = "Zorblat Quexin"
# (prefix, span template with # for a random digit, PII type or None for a hard negative)
SENTENCE_TEMPLATES = [
    ("my name is ", "{given} {surname}", "person"),
    ("we met ", "{given} {surname}", "person"),
    ("Dr. ", "{word} {surname}", "person"),
    ("Dr. ", UNLISTED_NAME, "person"),
    ("we saw ", "{word} River", None),
    ("we read ", "{word} {word}", None),
    ("call ", "(4##) 555-0###", "local_phone"),
    ("tel ", "0## ### ####", "local_phone"),
    ("order ", "1## ### ####", None),
    ("ssn ", "2##-1#-1###", "national_id"),
    ("like ", "000-00-0000", None),
    ("iban ", "DE89 3704 0044 0532 0130 00", "bank_account"),
    ("code ", "XY00 #### #### ####", None),
    ("born on ", "19##-0#-1#", "birth_date"),
    ("published ", "20##-0#-1#", None),
    ("since ", "20##-0#-1#", None),
    ("lives at ", "1## {word} Street", "street_address"),
    ("wohnt ", "{word}straße 1#", "street_address"),
    ("about ", "1# {word}", None),
    ("token = ", "fake####fake####fake####", "secret"),
    ("commit ", "abc#####def#####abc#####", None),
    ("mail ", "nobody## [at] invalid [dot] org", "spelled_email"),
    ("mail ", "nobody##@example.org", "email"),
]


def find_reference_spans(text):
    def is_valid_match(kind, matched_text):
        digits = re.sub("[^0-9]", "", matched_text)
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match.group())
    ]


def make_synthetic_corpus(seed, n_docs):
    """Return documents that each embed one templated sentence in random words, and their ground-truth PII spans."""
    rng = random.Random(seed)
    rows = []
    expected_spans = set()
    for doc_id in range(n_docs):
        prefix, template, kind = SENTENCE_TEMPLATES[doc_id % len(SENTENCE_TEMPLATES)]
        given_name, surname = (
            rng.choice(sorted(names)).title() for names in (GIVEN_NAMES, SURNAMES)
        )
        rendered = template.format(
            given=given_name, surname=surname, word=make_random_text(rng, 1).title()
        )
        left_context, span = f"{make_random_text(rng, 5)} {prefix}", re.sub(
            "#", lambda _: str(rng.randrange(1, 10)), rendered
        )
        rows.append((doc_id, f"{left_context}{span} {make_random_text(rng, 5)}"))
        expected_spans |= (
            {(doc_id, kind, len(left_context), len(left_context + span))}
            if kind
            else set()
        )
    return rows, expected_spans


def collect_document_spans(pii_df):
    return set(
        collect_multiset(
            pii_df.selectExpr("doc_id", "inline(spans)"),
            "doc_id",
            "kind",
            "start",
            "end",
        )
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_span_classifier(
        make_documents_df(spark, make_synthetic_corpus(1, 1500)[0])
    )


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "25",
    "256",
    "1.2.",
    "4111 1111 ",
    "1111",
    "é",
    "٣",
]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*TEXT_FRAGMENTS, "4111111111111111", "+49 30 1234", "0001.2.3.4"]
        ),
        max_size=14,
    ).map("".join)
)
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "@a", "+1 ", "Ab ", "a1-", "a [at] ", "1 A"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + " 1 at]"
    start = time.process_time()
    find_rule_spans(text), list(find_candidate_spans(text))
    assert time.process_time() - start < 5


def test_reliabilities_are_recovered_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (100_000, 1))
    is_correct = rng.random((100_000, 4)) < true_reliabilities
    has_vote = rng.random((100_000, 4)) < [0.3, 0.9, 0.6, 0.8]
    votes = np.where(is_correct, labels, -labels) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    np.testing.assert_allclose(
        estimate_reliabilities(patterns, counts, np.zeros(len(counts), bool)),
        true_reliabilities,
        atol=0.01,
    )


def test_uninformative_labeler_gets_low_reliability(spark):
    def label_by_length_parity(mention):
        return 1 if len("".join(mention.after)) % 2 else -1

    model = fit_span_classifier(
        make_documents_df(spark, make_synthetic_corpus(1, 1500)[0]),
        (*LABELERS, label_by_length_parity),
    )
    assert (
        model.reliabilities[-1] < 0.56
        and model.reliabilities[LABELERS.index(announced)] > 0.95
    )


def test_detects_held_out_pii_with_high_precision_and_recall(spark, classifier):
    rows, expected_spans = make_synthetic_corpus(2, 1000)
    detected_spans = collect_document_spans(
        find_personal_data(make_documents_df(spark, rows), classifier)
    )
    assert len(detected_spans & expected_spans) > 0.98 * max(
        len(expected_spans), len(detected_spans)
    )


def test_classifier_detects_name_when_all_labelers_abstain(classifier):
    assert [span[:3] for span in classifier.spans(f"so {UNLISTED_NAME} left")] == [
        ("person", 3, 17)
    ]
    assert classifier.spans("so Purple Mittens left") == []


def test_duplicates_do_not_affect_weights_and_max_examples_does_not_affect_reliabilities(
    spark, classifier
):
    rows, _ = make_synthetic_corpus(1, 1500)
    model_with_duplicates = fit_span_classifier(
        make_documents_df(spark, rows + rows[:1] * 700, partitions=5)
    )
    np.testing.assert_allclose(model_with_duplicates.weights, classifier.weights)
    subsampled_model = fit_span_classifier(
        make_documents_df(spark, rows), max_examples=30
    )
    np.testing.assert_array_equal(
        subsampled_model.reliabilities, classifier.reliabilities
    )
    assert (
        np.count_nonzero(subsampled_model.weights)
        < 400
        < np.count_nonzero(classifier.weights)
    )


def test_redaction_handles_edge_cases_and_preserves_columns(spark):
    pii_text = "🙂 a@b.example +4111 1111 1111 6 and 10.0.0.1, said Mr. John Smith."
    docs_df = make_documents_df(
        spark, [*make_edge_case_rows(), (1, pii_text), (1, pii_text)]
    )
    pii_df = find_personal_data(docs_df, fit_span_classifier(docs_df))
    assert pii_df.columns == docs_df.columns
    assert collect_document_spans(pii_df) == {
        (1, *span) for span in [*find_reference_spans(pii_text), ("person", 55, 65)]
    }
    redacted_rows = [(1, "🙂 [EMAIL] [PHONE] and [IP], said Mr. [PERSON].")] * 2
    assert collect_multiset(redact(pii_df), "doc_id", "text") == collect_multiset(
        make_documents_df(spark, make_edge_case_rows() + redacted_rows),
        "doc_id",
        "text",
    )


def test_classifier_fitted_on_empty_corpus_falls_back_to_labeler_votes(spark):
    model = fit_span_classifier(make_documents_df(spark, []))
    assert [
        span[0]
        for span in model.spans("Ask Mary Jones at Silver Lake or Purple Mittens.")
    ] == ["person"]
    assert find_personal_data(make_documents_df(spark, []), model).collect() == []
