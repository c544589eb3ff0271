"""A classifier that predicts a paragraph's licence family, if any, from its word n-grams.

The model is a multinomial logistic regression on binary features for the unigrams and bigrams used in licence
notices. Training examples are randomly augmented templates mixed with background paragraphs from the corpus.
The background paragraphs form the ``unknown`` class, together with hard negatives: notices of unlisted
licences, boilerplate shared between families, and short names outside a licensing context. A held-out set
is used to calibrate the probabilities by temperature scaling, and to choose the ``unknown`` probability
threshold below which a family is predicted.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from starcast.functions.arrays import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    is_run_start,
)
from starcast.llm.license_templates import (
    BOILERPLATE,
    CLOSINGS,
    LICENSE_NAMES,
    NOTICES,
    OPENINGS,
    SHORT_NAMES,
)
from starcast.llm.words import ngram_hashes, lag_values, split_terms

CLASSES = ("unknown", *LICENSE_NAMES)
EXAMPLES_PER_FAMILY = 200
STEPS = 150
# Maximum false positive rate on held-out paragraphs without a known licence.
FALSE_ALARM_RATE = 0.01

_LEARNING_RATE = 1.0
_L2 = 1e-5
_TEMPERATURES = np.geomspace(0.25, 4, 17)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier.

    Attributes:
        vocabulary: Hashed n-grams used as features.
        weights: Matrix with one row per feature and one column for each of :data:`CLASSES`.
        bias: Per-class intercepts.
        max_unknown: A family is predicted only if the probability of ``unknown`` is below this threshold.
    """

    vocabulary: pd.Index
    weights: np.ndarray
    bias: np.ndarray
    max_unknown: float = 0.5

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's distinct feature ids as a flat array with offsets."""
        hashes, paragraph_ids = _extract_ngrams(paragraphs)
        return self.gather(
            self.vocabulary.get_indexer(hashes), paragraph_ids, len(paragraphs)
        )

    def gather(
        self, feature_ids: np.ndarray, paragraph_ids: np.ndarray, n_paragraphs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`features`, but take each n-gram's vocabulary index (-1 if absent) and paragraph index."""
        in_vocab = np.flatnonzero(feature_ids >= 0)
        flat_indices = np.sort(
            paragraph_ids[in_vocab] * len(self.vocabulary) + feature_ids[in_vocab]
        )
        paragraph_ids, feature_ids = np.divmod(
            flat_indices[is_run_start(flat_indices)], len(self.vocabulary)
        )
        return feature_ids, lengths_to_offsets(
            np.bincount(paragraph_ids, minlength=n_paragraphs)
        )

    def probabilities(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each paragraph."""
        logits = list_sums(self.weights[features], offsets) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def tempered(self, temperature: float) -> "LicenseModel":
        """Return a copy of the model with all logits divided by ``temperature``."""
        return replace(
            self, weights=self.weights / temperature, bias=self.bias / temperature
        )


def fit_license_model(background: Sequence[str], seed: int = 0) -> LicenseModel:
    """Train and calibrate the classifier, using ``background`` paragraphs that contain no licence notice."""
    model, rng = init_license_model(), random.Random(seed)
    texts, labels = _generate_examples(background[::2], rng)
    model = _train_adagrad(model, *model.features(texts), labels)

    texts, labels = _generate_examples(background[1::2], rng)
    held_out = model.features(texts)

    def log_loss(candidate: LicenseModel) -> float:
        return -np.log(
            candidate.probabilities(*held_out)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    model = min(
        (model.tempered(temperature) for temperature in _TEMPERATURES.tolist()),
        key=log_loss,
    )
    threshold = np.quantile(
        model.probabilities(*held_out)[labels == 0, 0], FALSE_ALARM_RATE
    )
    return replace(model, max_unknown=min(model.max_unknown, float(threshold)))


def init_license_model() -> LicenseModel:
    """Create an untrained model with the template vocabulary and zero weights."""
    templates = [
        text
        for by_family in (LICENSE_NAMES, NOTICES)
        for texts in by_family.values()
        for text in texts
    ]
    vocabulary = np.unique(
        _extract_ngrams(pa.array([*templates, *OPENINGS, *CLOSINGS, *BOILERPLATE]))[0]
    )
    weights = np.zeros((len(vocabulary), len(CLASSES)), np.float32)
    return LicenseModel(pd.Index(vocabulary), weights, weights[0].copy())


def _extract_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and paragraph index of every unigram and bigram."""
    words = split_terms(paragraphs)
    unigrams, bigrams = ngram_hashes(words.hashes(), words.offsets, 2)
    paragraph_ids = words.text_of_word
    has_previous = lag_values(paragraph_ids, words.offsets, -1) >= 0
    return np.concatenate([unigrams, bigrams[has_previous]]), np.concatenate(
        [paragraph_ids, paragraph_ids[has_previous]]
    )


def _generate_examples(
    background: Sequence[str], rng: random.Random
) -> tuple[pa.Array, np.ndarray]:
    def maybe_add_background(text: str) -> str:
        return (
            f"{rng.choice(background)} {text}"
            if background and rng.random() < 0.3
            else text
        )

    def augment_name(name: str) -> str:
        opening, closing = (
            rng.choice(phrases) if rng.random() < 0.7 else ""
            for phrases in (OPENINGS, CLOSINGS)
        )
        return maybe_add_background(f"{opening} {name} {closing}")

    def augment_notice(notice: str) -> str:
        return maybe_add_background(
            " ".join(word for word in notice.split() if rng.random() > 0.05)
        )

    def generate_positive(family: str) -> str:
        if family in NOTICES and rng.random() < 0.3:
            return augment_notice(rng.choice(NOTICES[family]))
        return augment_name(rng.choice(LICENSE_NAMES[family]))

    legal_words = " ".join(
        [*OPENINGS, *CLOSINGS, *map(" ".join, NOTICES.values())]
    ).split()
    hard_negatives = [*SHORT_NAMES.values(), *BOILERPLATE]
    negatives = [
        *background,
        *[
            maybe_add_background(rng.choice(hard_negatives))
            for _ in range(EXAMPLES_PER_FAMILY)
        ],
    ]
    for _ in range(2 * EXAMPLES_PER_FAMILY):
        negatives += [
            augment_name("Unlisted"),
            maybe_add_background(" ".join(rng.sample(legal_words, rng.randint(0, 40)))),
        ]
    positives = [
        generate_positive(family)
        for family in CLASSES[1:]
        for _ in range(EXAMPLES_PER_FAMILY)
    ]
    class_sizes = [len(negatives), *[EXAMPLES_PER_FAMILY] * len(LICENSE_NAMES)]
    return pa.array(negatives + positives), parent_indices(np.array(class_sizes))


def _train_adagrad(
    model: LicenseModel, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> LicenseModel:
    """Minimise the L2-regularised cross-entropy with AdaGrad."""
    model = replace(model, weights=model.weights.copy(), bias=model.bias.copy())
    examples_by_feature = parent_indices(np.diff(offsets))[
        np.argsort(features, kind="stable")
    ]
    feature_offsets = lengths_to_offsets(
        np.bincount(features, minlength=len(model.vocabulary))
    )
    accumulators = [np.full_like(model.weights, 1e-6), np.full_like(model.bias, 1e-6)]
    for _ in range(STEPS):
        error = model.probabilities(features, offsets)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        gradients = list_sums(
            error[examples_by_feature], feature_offsets
        ) + _L2 * model.weights, error.sum(axis=0)
        for parameter, accumulator, gradient in zip(
            (model.weights, model.bias), accumulators, gradients, strict=True
        ):
            accumulator += gradient**2
            parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model
