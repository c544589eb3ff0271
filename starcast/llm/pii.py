"""Detect and redact PII with a weakly supervised classifier that needs no manual labels.

Deterministic rules detect email and IP addresses, card numbers and international phone numbers. Names, street
addresses, secrets and similar kinds are matched as candidates, on which the labelers in
:mod:`starcast.llm.pii_labelers` vote. Votes are aggregated over the whole corpus, :mod:`starcast.llm.label_model`
converts them to soft labels, and a logistic regression learns those from each span's votes, words, shape and context.
It can therefore accept a span on which all labelers abstain, if its words mostly occur where the labelers agree.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import parent_indices
from starcast.llm.label_model import (
    estimate_reliabilities,
    log_odds,
    logistic,
    soft_labels,
)
from starcast.llm.pii_labelers import LABELERS, Labeler, Mention
from starcast.llm.pii_patterns import (
    KINDS,
    RULE_KINDS,
    find_candidate_spans,
    find_rule_spans,
)
from starcast.llm.words import map_in_chunks, chunk_batches
from starcast.operators.ordering import top_k_per_group
from starcast.sources.tables import stored_briefly

THRESHOLD = 0.5
# Maximum number of training spans, sampled evenly across vote patterns.
MAX_EXAMPLES = 20_000
# Prior probability that a candidate is PII when all labelers abstain.
UNVOTED_LABEL = 0.05

_EXAMPLES_PER_PATTERN = 1_000
_MAX_EXAMPLE_WEIGHT = 100
_N_FEATURES = 2**18
_ITERATIONS = 200
_LEARNING_RATE = 0.5
_L2 = 0.1

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean, probability: double>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_rule": pa.bool_(),
        "probability": pa.float64(),
    }
)
_SHAPE_PATTERNS = {re.compile(r"[^\W\d_]+"): "a", re.compile(r"\d+"): "9"}


@dataclass(frozen=True)
class SpanClassifier:
    """Binary classifier that predicts whether a candidate span is PII.

    Attributes:
        labelers: The labeling functions.
        reliabilities: Estimated accuracy of each labeler.
        weights: One weight per labeler, followed by one per hashed feature.
    """

    labelers: Sequence[Labeler]
    reliabilities: np.ndarray
    weights: np.ndarray

    def probability(self, mention: Mention) -> float:
        """Return the probability that a candidate is PII."""
        vote_weights = self.weights[: len(self.labelers)]
        feature_weights = self.weights[len(self.labelers) :]
        votes = [labeler(mention) for labeler in self.labelers]
        vote_logit = vote_weights @ votes if any(votes) else log_odds(UNVOTED_LABEL)
        return float(
            logistic(vote_logit + feature_weights[_extract_features(mention)].sum())
        )

    def spans(self, text: str) -> list[tuple]:
        """Return all rule matches, plus accepted candidates that overlap no rule match or likelier retained span."""
        rule_spans = [(*span, True, 1.0) for span in find_rule_spans(text)]
        candidates = [
            (*span, False, self.probability(Mention.of(text, span)))
            for span in find_candidate_spans(text)
        ]
        accepted = sorted(
            (span for span in candidates if span[-1] > THRESHOLD),
            key=lambda span: -span[-1],
        )
        is_covered, selected = bytearray(len(text)), []
        for kind, start, end, by_rule, probability in rule_spans + accepted:
            if by_rule or not any(is_covered[start:end]):
                is_covered[start:end] = b"\1" * (end - start)
                selected.append((kind, start, end, by_rule, probability))
        return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def fit_span_classifier(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    max_examples: int = MAX_EXAMPLES,
) -> SpanClassifier:
    """Estimate labeler reliabilities from all of ``docs``, then train the classifier on a sample of the spans.

    Only ``text`` is read. Identical spans with the same context are deduplicated, so duplicate rows and copied text
    add no weight. If there are no spans, as with empty input, all labelers get the same reliability.

    Args:
        labelers: The labeling functions. One row per kind and vote combination is collected to the driver.
        max_examples: Maximum size of the training sample.
    """
    votes_df = docs.select("text").mapInArrow(
        partial(_apply_labelers, labelers),
        "kind string, votes binary, features array<int>",
    )
    with stored_briefly(votes_df.distinct()) as spans_df:
        patterns = (
            spans_df.groupBy("kind", "votes").count().orderBy("kind", "votes").collect()
        )
        hashed_df = spans_df.withColumns(
            {
                "pattern": F.struct("kind", "votes"),
                "draw": F.xxhash64("votes", "features"),
            }
        )
        stratified_df = top_k_per_group(
            hashed_df, "pattern", ["draw"], _EXAMPLES_PER_PATTERN
        ).orderBy("place", "draw")
        examples = (
            stratified_df.limit(max_examples)
            .select("kind", "votes", "features")
            .collect()
        )

    votes = np.frombuffer(b"".join(row.votes for row in patterns), np.int8).reshape(
        len(patterns), len(labelers)
    )
    counts = np.array([row["count"] for row in patterns], float)
    is_rule_match = np.array([row.kind in RULE_KINDS for row in patterns], bool)
    reliabilities = estimate_reliabilities(votes, counts, is_rule_match)
    labels = np.where(
        votes.any(axis=1) | is_rule_match,
        soft_labels(votes, reliabilities, is_rule_match),
        UNVOTED_LABEL,
    )

    pattern_to_id = {(row.kind, row.votes): i for i, row in enumerate(patterns)}
    pattern_ids = np.array(
        [pattern_to_id[row.kind, row.votes] for row in examples], int
    )
    sample_weights = np.minimum(
        counts[pattern_ids] / np.bincount(pattern_ids)[pattern_ids], _MAX_EXAMPLE_WEIGHT
    )
    weights = _train_logistic_regression(
        [row.features for row in examples],
        votes[pattern_ids],
        labels[pattern_ids],
        sample_weights,
        reliabilities,
    )
    return SpanClassifier(labelers, reliabilities, weights)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each text, ordered by :data:`KINDS` and then by start.

    Each span has a ``kind``, zero-based ``start`` and exclusive ``end`` offsets in code points, a ``by_rule`` flag
    and a ``probability``. Rule matches are always kept, even if two kinds overlap. Among overlapping candidates the
    most probable is kept, with ties going to the earlier kind. Null and empty texts have no spans. Rows are processed
    independently, including duplicates, and empty input returns no rows. An existing ``spans`` column is overwritten.
    Each text is loaded fully into memory, using about six bytes per character.
    """

    def detect_in_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classifier.spans(text or "") for text in texts.to_pylist()],
            pa.list_(_SPAN_TYPE),
        )

    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return map_in_chunks(detect_in_chunk, texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to the result.
    return docs.withColumn("spans", detect_spans.asNondeterministic()("text"))


def redact(annotated_df: DataFrame) -> DataFrame:
    """Replace the ``spans`` from :func:`find_personal_data` in each ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. Null text stays null.
    """

    def redact_text(text: str, spans: list[dict]) -> str:
        parts, pos = [], 0
        for span in sorted(spans, key=lambda span: span["start"]):
            if span["start"] >= pos:
                parts += [text[pos : span["start"]], f"[{span['kind'].upper()}]"]
            pos = max(pos, span["end"])
        return "".join([*parts, text[pos:]])

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(
            [text and redact_text(text, row_spans) for text, row_spans in rows],
            pa.string(),
        )

    return annotated_df.withColumn("text", redact_batch("text", "spans"))


def _apply_labelers(
    labelers: Sequence[Labeler], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts = filter(None, batch["text"].to_pylist())
        mentions = [
            Mention.of(text, span)
            for text in texts
            for span in (*find_rule_spans(text), *find_candidate_spans(text))
        ]
        if mentions:
            columns = {
                "kind": [mention.kind for mention in mentions],
                "votes": [
                    np.array(
                        [labeler(mention) for labeler in labelers], np.int8
                    ).tobytes()
                    for mention in mentions
                ],
                "features": pa.array(
                    map(_extract_features, mentions), pa.list_(pa.int32())
                ),
            }
            yield pa.record_batch(columns)


def _extract_features(mention: Mention) -> list[int]:
    """Hash a span's kind, shape, words and context into features. Their count is bounded regardless of span length."""
    shape = mention.text
    for pattern, symbol in _SHAPE_PATTERNS.items():
        shape = pattern.sub(symbol, shape)
    features = [
        "",
        f"shape {shape}",
        f"whole {mention.words}",
        f"first {mention.words[:1]}",
        f"last {mention.words[-1:]}",
        *[f"before {word}" for word in mention.before],
        *[f"after {word}" for word in mention.after],
    ]
    return [
        zlib.crc32(f"{mention.kind} {feature}".encode()) % _N_FEATURES
        for feature in features
    ]


def _train_logistic_regression(
    features: list[list[int]],
    votes: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    reliabilities: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to soft labels with AdaGrad, initialised from and regularised towards the label model.

    Each example contributes two loss terms: one with its votes, and one without them, scaled by ``sample_weights``
    (the number of spans it represents). Only the second term makes word and context features learn the votes' signal.
    """
    example_indices = parent_indices(np.array([len(row) for row in features], int))
    active_features, feature_indices = np.unique(
        np.array([feature for row in features for feature in row], int),
        return_inverse=True,
    )
    prior = np.concatenate([log_odds(reliabilities), np.zeros(len(active_features))])
    coefficients = prior.copy()
    squared_gradient_sum = np.full(len(prior), 1e-8)
    for _ in range(_ITERATIONS):
        vote_weights, feature_weights = np.split(coefficients, [len(reliabilities)])
        feature_logits = np.bincount(
            example_indices, feature_weights[feature_indices], len(labels)
        )
        errors_with_votes = logistic(feature_logits + votes @ vote_weights) - labels
        errors = errors_with_votes + sample_weights * (
            logistic(feature_logits) - labels
        )
        gradient = np.concatenate(
            [
                errors_with_votes @ votes,
                np.bincount(
                    feature_indices, errors[example_indices], len(active_features)
                ),
            ]
        )
        gradient += _L2 * (coefficients - prior)
        squared_gradient_sum += gradient**2
        coefficients -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)

    weights = np.zeros(len(reliabilities) + _N_FEATURES, np.float32)
    weights[
        np.concatenate(
            [np.arange(len(reliabilities)), len(reliabilities) + active_features]
        )
    ] = coefficients
    return weights
