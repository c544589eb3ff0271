"""A bag-of-subwords toxicity classifier (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Each word and its character n-grams are hashed into a shared embedding table. A text is represented by
the mean of its subword embeddings, which a linear softmax layer maps to class probabilities. The
embeddings and output layer are trained jointly. An out-of-vocabulary misspelling shares most of its
n-grams with the intended word, so it gets a similar vector.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from starcast.llm.corpus import sample_texts
from starcast.llm.words import (
    TokenizedTexts,
    map_in_chunks,
    chunk_batches,
    release_unused_memory,
    split_terms,
)

THRESHOLD = 0.5

# Decay rates for Adam's first and second moment estimates.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.99


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    Attributes:
        max_bytes: Maximum bytes of labelled training text per class.
        shortest: Minimum subword length in characters, including word boundary markers.
        longest: Maximum subword length.
        buckets: Number of hash buckets for subwords.
        dims: Embedding dimension.
        steps: Number of full-batch gradient steps.
        learning_rate: Initial step size.
        sparsity: Penalty on each embedding's L2 norm, which keeps irrelevant subwords' embeddings at zero.
        commonness: Extra penalty proportional to a subword's frequency in non-toxic text. Without it, common
            subwords act as a proxy for the intercept, and texts that lack them score as toxic.
        seed: Random seed for sampling and weight initialization.
    """

    max_bytes: int = 6_000_000
    shortest: int = 3
    longest: int = 5
    buckets: int = 2**21
    dims: int = 8
    steps: int = 100
    learning_rate: float = 1.0
    sparsity: float = 1e-6
    commonness: float = 0.03
    seed: int = 0


DEFAULT_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier.

    Attributes:
        settings: Hyperparameters used for training.
        buckets: Hash buckets with a nonzero embedding.
        embeddings: Embedding matrix, with one row per entry in ``buckets``.
        output: Output layer weights, with columns for the non-toxic and toxic classes.
        bias: Output layer intercepts, one per class.
    """

    settings: ToxicitySettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic, or 0 if it is null or has no words.

        The score is independent of other rows and columns. Each text is processed whole, using up to
        100 times its size in memory.
        """

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Averaging and the linear layer commute, so each bucket is projected once.
            bucket_margins = np.zeros(self.settings.buckets, np.float32)
            bucket_margins[self.buckets] = self.embeddings @ (
                self.output[:, 1] - self.output[:, 0]
            )
            return (
                map_in_chunks(partial(self._probabilities, bucket_margins), texts)
                for texts in batches
            )

        return toxicity(F.make_valid_utf8(text))

    def _probabilities(self, bucket_margins: np.ndarray, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        word_ids, _, subwords, offsets = _build_vocabulary(words, self.settings)
        margin_sums = list_sums(
            list_sums(bucket_margins[subwords].astype(float), offsets)[word_ids],
            words.offsets,
        )
        n_subwords = list_sums(np.diff(offsets)[word_ids], words.offsets)
        margin = margin_sums / np.maximum(n_subwords, 1) + self.bias[1] - self.bias[0]
        return pa.array(np.where(n_subwords > 0, _sigmoid(margin), 0))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Fit the classifier on a bounded sample of the documents that have a ``toxic`` label of 0 or 1.

    A document is toxic if any of its labels is 1. Classes are weighted equally. With no toxic examples
    (e.g. an empty table), no text scores as toxic; with only toxic examples, every text with words does.
    Duplicate labels are deduplicated, but duplicate documents are not. Other columns are ignored.

    Training needs about 20 times the sample's size in memory, so it runs on an executor and only the
    model is collected to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches).sort_by(
                [("text", "ascending"), ("label", "ascending")]
            )
            model = train(
                table["text"].combine_chunks(), np.asarray(table["label"]), settings
            )
            release_unused_memory()
            weights = model.buckets, model.embeddings, model.output, model.bias
            yield pa.record_batch({"weights": [pickle.dumps(weights)]})

    doc_labels_df = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    sample_df = sample_texts(docs, doc_labels_df, settings.max_bytes, settings.seed)
    model_rows = (
        sample_df.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    )
    if not model_rows:
        return train(pa.array([], pa.string()), np.empty(0, int), settings)
    return ToxicityModel(settings, *pickle.loads(model_rows[0].weights))


def train(
    texts: pa.Array, is_toxic: np.ndarray, settings: ToxicitySettings = DEFAULT_SETTINGS
) -> ToxicityModel:
    """Minimise the class-balanced cross-entropy on in-memory texts, using Adam and soft thresholding."""
    dims = settings.dims
    output = (
        np.random.default_rng(settings.seed).normal(size=(dims, 2)).astype(np.float32)
    )
    if not is_toxic.any():
        return ToxicityModel(
            settings,
            np.empty(0, int),
            np.empty((0, dims)),
            output,
            np.array([0, -np.inf]),
        )
    bags = _Bags.of(texts, settings)
    sample_weight = 0.5 / np.bincount(is_toxic)[is_toxic]
    embeddings, bias = np.zeros((len(bags.buckets), dims), np.float32), np.zeros((1, 2))
    optimisers = [_Adam(parameter) for parameter in (embeddings, output, bias)]
    penalty = (
        settings.sparsity
        + settings.commonness * bags.spread(2 * sample_weight * (1 - is_toxic))[:, None]
    )
    for learning_rate in np.linspace(
        settings.learning_rate, 0, settings.steps, endpoint=False
    ).tolist():
        # The two classes' errors are equal and opposite, so one margin per text is enough.
        margin_weights = output[:, 1] - output[:, 0]
        signs = np.array([-1, 1], np.float32)
        margin = bags.average(embeddings @ margin_weights) + bias[0] @ signs
        error = (_sigmoid(margin) - is_toxic) * sample_weight
        bucket_grad = bags.spread(error).astype(np.float32)
        gradients = (
            np.outer(bucket_grad, margin_weights),
            np.outer(bucket_grad @ embeddings, signs),
            error.sum() * signs[None],
        )
        step_size, _, _ = [
            adam.step(gradient, learning_rate)
            for adam, gradient in zip(optimisers, gradients, strict=True)
        ]
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))[:, None]
        thresholded_norms = np.maximum(
            norms - step_size * penalty * np.linalg.norm(margin_weights), 0
        )
        embeddings *= thresholded_norms / np.maximum(norms, 1e-12)
    is_nonzero = embeddings.any(axis=1)
    return ToxicityModel(
        settings, bags.buckets[is_nonzero], embeddings[is_nonzero], output, bias[0]
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a binary softmax, given the logit difference."""
    return np.exp(-np.logaddexp(0, -margin))


class _Adam:
    """Adam optimiser that updates a matrix in place, with one step size per row."""

    def __init__(self, parameter: np.ndarray):
        self.parameter, self.n_steps = parameter, 0
        self.mean = np.zeros_like(parameter)
        self.square = np.zeros_like(parameter[:, :1])

    def step(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        self.n_steps += 1
        self.mean += (1 - _ADAM_BETA1) * (gradient - self.mean)
        self.square += (1 - _ADAM_BETA2) * (
            np.einsum("ij,ij->i", gradient, gradient)[:, None] - self.square
        )
        step_size = learning_rate / (
            np.sqrt(self.square / (1 - _ADAM_BETA2**self.n_steps)) + 1e-12
        )
        self.parameter -= step_size / (1 - _ADAM_BETA1**self.n_steps) * self.mean
        return step_size


@dataclass(frozen=True)
class _Bags:
    """Bag-of-subwords features, factored into sparse text-by-word and word-by-bucket matrices."""

    buckets: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray
    word_offsets: np.ndarray
    subwords: np.ndarray
    subword_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, settings: ToxicitySettings) -> "_Bags":
        chunk_columns = [
            _bag_of_words_columns(chunk["text"], settings)
            for chunk in chunk_batches([pa.record_batch({"text": texts})])
        ]
        word_hashes, word_weights, n_words, vocabulary, subwords, n_subwords = map(
            np.concatenate, zip(*chunk_columns, strict=True)
        )
        vocabulary, first_idx = np.unique(vocabulary, return_index=True)
        subwords, buckets = pd.factorize(
            subwords[
                concat_ranges(
                    lengths_to_offsets(n_subwords)[first_idx], n_subwords[first_idx]
                )
            ]
        )
        word_ids = np.searchsorted(vocabulary, word_hashes)
        return cls(
            buckets,
            word_ids,
            word_weights,
            lengths_to_offsets(n_words),
            subwords,
            lengths_to_offsets(n_subwords[first_idx]),
        )

    def average(self, per_bucket: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords."""
        per_word = list_sums(per_bucket[self.subwords], self.subword_offsets)
        return list_sums(per_word[self.words] * self.word_shares, self.word_offsets)

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of :meth:`average`, mapping per-text values back to buckets."""
        contributions = (
            np.repeat(per_text, np.diff(self.word_offsets)) * self.word_shares
        )
        per_word = np.bincount(self.words, contributions)
        return np.bincount(
            self.subwords, np.repeat(per_word, np.diff(self.subword_offsets))
        )


def _bag_of_words_columns(
    texts: pa.Array, settings: ToxicitySettings
) -> tuple[np.ndarray, ...]:
    """Build the sparse bag-of-words arrays for a chunk of texts.

    Returns:
        The hashes and weights of each text's distinct words, the distinct word count per text, the
        vocabulary hashes, their subword buckets, and the subword count per vocabulary word.
    """
    words = split_terms(texts)
    word_ids, vocabulary, subwords, offsets = _build_vocabulary(words, settings)
    n_subwords = np.diff(offsets)
    subwords_per_text = list_sums(n_subwords[word_ids], words.offsets)
    packed_keys, counts = np.unique(
        words.text_of_word << 32 | word_ids, return_counts=True
    )
    text_ids = packed_keys >> 32
    word_ids = packed_keys & 0xFFFFFFFF
    n_words = np.bincount(text_ids, minlength=len(texts))
    return (
        vocabulary[word_ids],
        counts / subwords_per_text[text_ids],
        n_words,
        vocabulary,
        subwords.astype(np.int32),
        n_subwords,
    )


def _build_vocabulary(
    words: TokenizedTexts, settings: ToxicitySettings
) -> tuple[np.ndarray, ...]:
    """Return each token's vocabulary ID, the vocabulary hashes, and the subword buckets with per-word offsets."""
    word_ids, hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(hashes), np.int64)
    occurrence_idx[word_ids] = np.arange(len(word_ids))

    # Pad each distinct word with spaces as boundary markers, then decode to code points.
    padded_lengths = words.lengths[occurrence_idx] + 2
    padded_bytes = np.take(
        words.data,
        concat_ranges(words.starts[occurrence_idx] - 1, padded_lengths),
        mode="clip",
    )
    byte_offsets = lengths_to_offsets(padded_lengths)
    padded_bytes[byte_offsets[:-1]] = padded_bytes[byte_offsets[1:] - 1] = ord(" ")
    code_points = np.frombuffer(
        padded_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    n_chars = list_sums(padded_bytes & 0xC0 != 0x80, byte_offsets)
    char_word_ids = parent_indices(n_chars)
    remaining_chars = n_chars[char_word_ids] - concat_ranges(0, n_chars)

    ngram_lengths = range(settings.shortest, settings.longest + 1)
    hashes_by_length = []
    ngram_hash = np.zeros_like(code_points)
    for length in range(1, settings.longest + 1):
        ngram_hash = mix64(
            ngram_hash * GOLDEN_RATIO_64 + np.roll(code_points, 1 - length)
        )
        hashes_by_length.append(ngram_hash)
    subword_hashes = np.stack(
        [hashes[char_word_ids], *hashes_by_length[settings.shortest - 1 :]], axis=1
    )
    is_valid = np.stack(
        [
            remaining_chars == n_chars[char_word_ids],
            *[remaining_chars >= length for length in ngram_lengths],
        ],
        axis=1,
    )
    offsets = lengths_to_offsets(
        list_sums(is_valid.sum(axis=1), lengths_to_offsets(n_chars))
    )
    return (
        word_ids,
        hashes,
        (subword_hashes[is_valid] % settings.buckets).view(np.int64),
        offsets,
    )
