"""Detect licence notices in each paragraph: a classifier predicts the family and template matching confirms it."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starcast.functions.arrays import parent_indices, concat_ranges
from starcast.llm.corpus import sample_texts
from starcast.llm.license_model import (
    CLASSES,
    LicenseModel,
    fit_license_model,
    init_license_model,
)
from starcast.llm.license_templates import LICENSE_NAMES, NOTICES, RESTRICTIONS
from starcast.llm.words import map_in_chunks, ngram_hashes, split_terms

# Maximum size of the corpus sample used as background paragraphs for training.
MAX_BACKGROUND_BYTES = 500_000
MIN_SIMILARITY = 0.85
# Number of top-ranked families whose templates are compared with a paragraph.
COMPARED_FAMILIES = 3

_RESTRICTION_WORDS = 8
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
            "confirmed": pa.bool_(),
        }
    )
)


def fit_on_corpus(
    docs: DataFrame, max_bytes: int = MAX_BACKGROUND_BYTES, seed: int = 0
) -> LicenseModel:
    """Fit the classifier on a size-limited sample, using paragraphs that match no template as negatives."""
    texts = sample_texts(docs, None, max_bytes, seed).toArrow()["text"].combine_chunks()
    paragraphs = pc.unique(_split_paragraphs(texts).flatten()).sort()
    scanner = _LicenseScanner(init_license_model(), MIN_SIMILARITY)
    words = split_terms(paragraphs)
    word_ids = scanner.model.vocabulary.get_indexer(words.hashes())
    is_background = np.ones(len(paragraphs), bool)
    for template in chain(*scanner.templates.values()):
        is_background[
            words.text_of_word[
                _template_similarities(word_ids, template) >= MIN_SIMILARITY
            ]
        ] = False
    return fit_license_model(paragraphs.filter(is_background).to_pylist(), seed)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add the columns ``findings`` (predicted licence families) and ``licenses`` (confirmed families).

    Each line is a paragraph, indexed from 0, and may reference several families. A finding contains the
    ``paragraph``, the ``family``, its calibrated ``probability``, the position-wise word ``similarity`` to the
    family's closest template, and a ``confirmed`` flag that is set when this reaches ``min_similarity``.
    A Creative Commons name is not confirmed if an additional restriction follows it. Probability ties are
    broken by template order. Both arrays are empty for a null or empty text, and existing columns with these
    names are overwritten. Rows are scanned independently, including duplicates, and empty input gives empty
    output. Each text is processed in memory, using about 30 bytes per input byte.

    A name or notice wrapped over any number of consecutive lines is matched as a whole and attributed to
    its first line.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(model, min_similarity)
        return (map_in_chunks(scanner.scan, texts) for texts in batches)

    confirmed = F.filter("findings", lambda finding: finding["confirmed"])["family"]
    scanned = docs.withColumn("findings", scan(F.make_valid_utf8("text")))
    return scanned.withColumn("licenses", F.array_sort(F.array_distinct(confirmed)))


def _split_paragraphs(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern(texts.fill_null(""), "\n")


def _find_line_wrapped_runs(
    is_continuation: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of words that continues across a line break."""
    bounds = np.append(np.flatnonzero(~is_continuation), len(line_ids))
    is_wrapped = line_ids[bounds[:-1]] < line_ids[bounds[1:] - 1]
    return bounds[:-1][is_wrapped], np.diff(bounds)[is_wrapped]


def _template_similarities(words: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Slide the template over ``words`` and return the fraction of template words that match at each offset."""
    padded = np.append(words, np.full(len(template), -1))
    return sum(
        padded[i : i + len(words)] == word for i, word in enumerate(template)
    ) / len(template)


class _EncodedTexts(NamedTuple):
    """Texts encoded as indices into the model's vocabulary, with -1 for out-of-vocabulary terms.

    Attributes:
        words: Vocabulary index of each word.
        text: Index of the text containing each word.
        unread: Ids of the unigram and bigram ending at each word, masked with -1 once part of a confirmed notice.
    """

    words: np.ndarray
    text: np.ndarray
    unread: np.ndarray


class _LicenseScanner:
    """Classifies paragraphs and compares them with the templates."""

    def __init__(self, model: LicenseModel, min_similarity: float):
        self.model = model
        self.min_similarity = min_similarity
        self.templates = {
            family: self._numbered(names + NOTICES.get(family, []))
            for family, names in LICENSE_NAMES.items()
        }
        self.restrictions = {
            code: self._numbered([code, *spellings])
            for code, spellings in RESTRICTIONS.items()
        }
        self.commons_openings = np.concatenate(self._numbered(["CC", "Creative"]))

    def scan(self, texts: pa.Array) -> pa.Array:
        paragraphs = _split_paragraphs(texts)
        paragraph_offsets = np.asarray(paragraphs.offsets)
        words = split_terms(paragraphs.flatten())
        line_ids = words.text_of_word
        word_offsets = words.offsets[paragraph_offsets]
        n_breaks = np.diff(line_ids, prepend=0)
        ngram_ids = np.stack(
            list(
                map(
                    self.model.vocabulary.get_indexer,
                    ngram_hashes(words.hashes(), word_offsets, 2),
                )
            )
        )
        encoded = _EncodedTexts(
            ngram_ids[0].copy(), parent_indices(np.diff(word_offsets)), ngram_ids
        )
        bigram_ids = ngram_ids[1]

        # In-vocabulary bigrams link a notice across line breaks. A line without words ends the notice.
        bigram_ids[n_breaks > 1] = -1
        starts, lengths = _find_line_wrapped_runs(bigram_ids >= 0, line_ids)
        wrapped_findings = self._classify(encoded, starts, lengths)
        findings = {
            (line_ids[starts[i]], family): result
            for i, family, *result in wrapped_findings
            if result[-1]
        }

        bigram_ids[n_breaks > 0] = -1
        for i, family, *result in self._classify(
            encoded, words.offsets[:-1], words.counts
        ):
            findings.setdefault((i, family), result)
        findings_by_text = [[] for _ in range(len(texts))]
        for i, family in sorted(findings, key=lambda key: key[0]):
            text_idx = np.searchsorted(paragraph_offsets, i, "right") - 1
            findings_by_text[text_idx].append(
                (i - paragraph_offsets[text_idx], family, *findings[i, family])
            )
        return pa.array(findings_by_text, _FINDINGS_TYPE)

    def _classify(
        self, encoded: _EncodedTexts, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Classify runs of words and yield each finding, prefixed with its run index."""
        ngram_ids = encoded.unread[:, concat_ranges(starts, lengths)].ravel()
        probs = self.model.probabilities(
            *self.model.gather(
                ngram_ids, np.tile(parent_indices(lengths), 2), len(lengths)
            )
        )
        for run_idx in np.flatnonzero(probs[:, 0] < self.model.max_unknown):
            for finding in self._families(encoded, starts[run_idx], lengths[run_idx]):
                yield run_idx, *finding

    def _families(
        self, encoded: _EncodedTexts, start: int, length: int
    ) -> Iterator[tuple[str, float, float, bool]]:
        """Yield the top confirmed family, mask its match and repeat; if none is confirmed, yield the top candidate."""
        ngram_ids = encoded.unread[:, start : start + length]
        while True:
            features = np.unique(ngram_ids[ngram_ids >= 0])
            (probs,) = self.model.probabilities(features, np.array([0, len(features)]))
            if probs[0] >= self.model.max_unknown:
                return
            unconfirmed = []
            for class_idx in (
                1 + np.argsort(-probs[1:], kind="stable")[:COMPARED_FAMILIES]
            ):
                family = CLASSES[class_idx]
                similarity, template_length, positions = self._compare(
                    ngram_ids[0], family
                )
                ends = start + positions + template_length
                if similarity >= self.min_similarity and not all(
                    self._is_restricted(encoded, end, family) for end in ends
                ):
                    yield family, float(probs[class_idx]), similarity, True
                    ngram_ids[
                        :,
                        (positions[:, None] + np.arange(template_length)).clip(
                            max=length - 1
                        ),
                    ] = -1
                    break
                unconfirmed.append((family, float(probs[class_idx]), similarity, False))
            else:
                yield unconfirmed[0]
                return

    def _compare(self, words: np.ndarray, family: str) -> tuple[float, int, np.ndarray]:
        """Return the similarity, length and match positions of the family's closest template (longest on ties)."""
        matches = (
            (_template_similarities(words, template), len(template))
            for template in self.templates[family]
        )
        similarities, template_length = max(
            matches, key=lambda match: (match[0].max(initial=0), match[1])
        )
        max_similarity = float(similarities.max(initial=0))
        return (
            max_similarity,
            template_length,
            np.flatnonzero((similarities == max_similarity) & (similarities > 0)),
        )

    def _is_restricted(self, encoded: _EncodedTexts, end: int, family: str) -> bool:
        """Check whether a restriction not in ``family`` follows a Creative Commons name, before the next such name."""
        if not family.startswith("CC-"):
            return False
        lookahead = slice(end, end + _RESTRICTION_WORDS)
        words = encoded.words[lookahead][
            encoded.text[lookahead] == encoded.text[:end][-1]
        ]
        words = words[np.cumsum(np.isin(words, self.commons_openings)) == 0]
        extra_restrictions = [
            spellings
            for code, spellings in self.restrictions.items()
            if code not in family.split("-")
        ]
        return any(
            (_template_similarities(words, spelling) == 1).any()
            for spelling in chain(*extra_restrictions)
        )

    def _numbered(self, phrases: list[str]) -> list[np.ndarray]:
        words = split_terms(pa.array(phrases))
        return np.split(
            self.model.vocabulary.get_indexer(words.hashes()), words.offsets[1:-1]
        )
