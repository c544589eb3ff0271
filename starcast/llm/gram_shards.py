"""Executor-side functions for fitting and scoring with the :mod:`starcast.llm.kneser_ney` model.

Each n-gram is a column in a matrix of word hashes. N-grams are partitioned into *shards* by their last two words,
so a shard also holds all their suffixes except unigrams. Contexts, unigrams and weights are partitioned by
*hash range*. Arrays are shuffled as binary payloads in the ``parcel`` column.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    run_offsets,
    is_run_start,
)
from starcast.functions.parcels import (
    pack_arrays,
    assign_hash_ranges,
    unpack,
    unpack_and_concat,
)
from starcast.llm.words import (
    chunk_batches,
    ngram_hashes,
    lag_values,
    release_unused_memory,
    split_words,
    start_marker_hash,
)

# Weights are integer multiples of this unit (in nats), so sums do not depend on summation order.
FIXED_POINT_UNIT = 2**-24
# Payload types sent to a hash range for scoring: model weights, n-gram queries, and precomputed partial sums.
WEIGHTS, QUESTIONS, SETTLED = range(3)

_START, _END = start_marker_hash(1), 1
# Text chunk size small enough for the words to stay in the CPU cache during hashing.
_CACHED_BYTES = 2**18


class _NgramLevel(NamedTuple):
    """A shard's distinct n-grams of one order. ``suffix`` indexes each n-gram's suffix in the next lower order."""

    words: np.ndarray
    counts: np.ndarray
    occurrences: np.ndarray
    suffix: np.ndarray | None

    @property
    def keys(self) -> np.ndarray:
        """Keys for aggregating totals across shards: the context hash, or the word hash for unigrams."""
        return self.words[0] if self.suffix is None else _hash_ngrams(self.words[:-1])


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters used to compute the model weights.

    Attributes:
        discounts: Discounts for counts of 1, 2 and 3+, per n-gram order, lowest order first.
        uniform: Probability of a word under the uniform distribution.
        total: Sum of the unigram counts.
        freed: Sum of the unigram discounts, i.e. the mass reserved for backoff.
    """

    discounts: np.ndarray
    uniform: float
    total: int
    freed: float

    def of_shard(self, n_ranges: int, shard: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute weights for a shard's bigrams and higher orders from the :func:`add_totals` responses."""
        responses = responses.sort_by("hash_range")
        terms = []
        for n, level in enumerate(
            _build_levels(*_unpack_ngrams(shard["parcel"][0].as_py())), 1
        ):
            _, group_ids = _factorize_keys(level.keys)
            total, *count_of_counts = unpack_and_concat(
                responses["parcel"].filter(np.asarray(responses["n"]) == n).to_pylist()
            )
            if n == 1:
                probability = (
                    self._discounted(1, total[group_ids]) + self.freed * self.uniform
                ) / self.total
                continue
            discounted_counts = self._discounted(n, level.counts)
            backoff_mass = (
                self._freed(n, count_of_counts)[group_ids] * probability[level.suffix]
            )
            probability = (discounted_counts + backoff_mass) / total[group_ids]
            terms.append(
                (
                    _hash_ngrams(level.words),
                    level.occurrences,
                    np.log1p(discounted_counts / backoff_mass),
                )
            )
        weights = _build_weight_payloads(
            n_ranges, *map(np.concatenate, zip(*terms, strict=True))
        )
        release_unused_memory()
        return pa.Table.from_batches([weights])

    def of_totals(
        self, n_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute unigram weights and context backoff weights from the :func:`add_totals` totals."""
        for row in _rows(batches):
            keys, occurrences, total, *count_of_counts = _unpack_keyed(row["parcel"])
            if row["n"] == 1:
                log_weights = np.log1p(
                    self._discounted(1, total) / (self.freed * self.uniform)
                )
            else:
                log_weights = np.log(self._freed(row["n"], count_of_counts) / total)
            yield _build_weight_payloads(n_ranges, keys, occurrences, log_weights)

    def of_empty_context(self, n_ranges: int, occurrences: int) -> pa.Table:
        """Compute the empty-context weight, which applies to every token."""
        key = np.array([start_marker_hash(0)], np.uint64)
        log_weights = np.log([self.freed / self.total * self.uniform])
        return pa.Table.from_batches(
            [
                _build_weight_payloads(
                    n_ranges, key, np.array([occurrences]), log_weights
                )
            ]
        )

    def _discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return counts - self.discounts[n - 1][counts.clip(max=3) - 1]

    def _freed(self, n: int, count_of_counts: list[np.ndarray]) -> np.ndarray:
        return sum(
            discount * n_ngrams
            for discount, n_ngrams in zip(
                self.discounts[n - 1], count_of_counts, strict=True
            )
        )


def deal_grams(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams in each chunk of texts and partition them into per-shard payloads."""
    for batch in chunk_batches(batches):
        tokens, offsets = _tokenize(batch["text"])
        columns = [tokens]
        while len(columns) < order:
            columns.insert(0, lag_values(columns[0], offsets, _START))
        yield _build_ngram_payloads(
            n_shards,
            *_merge_ngram_counts([(np.stack(columns), np.ones(len(tokens), np.int64))])
        )


def count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's payloads into one. ``tally`` holds the count-of-counts (1 to 4) for each order from 2 up."""
    parts, n_buffered = [], 0
    for row in _rows(batches):
        parts.append(_unpack_ngrams(row["parcel"]))
        n_buffered += len(parts[-1][1])
        if n_buffered > max(2 * len(parts[0][1]), 2**20):
            parts = [_merge_ngram_counts(parts)]
            n_buffered = len(parts[0][1])
    ngram_counts = _merge_ngram_counts(parts)
    count_of_counts = [
        n
        for level in _build_levels(*ngram_counts)[1:]
        for n in _count_of_counts(level.counts)
    ]
    columns = (
        np.array([row["hash_range"]], np.int32),
        [_pack_ngrams(*ngram_counts)],
        pa.array([count_of_counts], pa.list_(pa.int64())),
    )
    yield pa.record_batch(list(columns), ["shard", "parcel", "tally"])


def ask_totals(
    n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each shard's partial context and unigram totals per order ``n``, pre-aggregated to one entry per key."""
    for row in _rows(batches):
        for n, level in enumerate(_build_levels(*_unpack_ngrams(row["parcel"])), 1):
            count_masks = [level.counts.clip(max=3) == count for count in (1, 2, 3)]
            sums = _sum_by_key(
                level.keys, level.occurrences, level.counts, *count_masks
            )
            yield _add_label_columns(
                _build_keyed_payloads(n_ranges, *sums), n=n, shard=row["shard"]
            )
    release_unused_memory()


def add_totals(asked: pa.Table) -> pa.Table:
    """Aggregate the partial totals for one hash range and n-gram order.

    Returns one response row per shard, followed by a summary row with a null shard and all totals. The summary's
    ``tally`` holds the count-of-counts (1 to 4), the number of keys, and the sums of their counts and occurrences.
    """
    parts = [_unpack_keyed(payload) for payload in asked["parcel"].to_pylist()]
    keys, *counters = map(np.concatenate, zip(*parts, strict=True))
    first_indices, group_ids = _factorize_keys(keys)
    occurrences, *sums = (
        _sum_by_index(group_ids, counter, len(first_indices)) for counter in counters
    )
    bounds = pairwise(lengths_to_offsets([len(part[0]) for part in parts]))
    responses = [
        pack_arrays(*[column[group_ids[start:end]] for column in sums])
        for start, end in bounds
    ]
    stats = [
        *_count_of_counts(sums[0]),
        len(first_indices),
        sums[0].sum(),
        occurrences.sum(),
    ]
    columns = {
        name: np.full(len(asked) + 1, asked[name][0].as_py(), np.int32)
        for name in ("hash_range", "n")
    }
    columns["shard"] = pa.array([*asked["shard"].to_pylist(), None], pa.int32())
    columns["parcel"] = [
        *responses,
        _pack_keyed(keys[first_indices], occurrences, *sums),
    ]
    return pa.table(
        columns
        | {"tally": pa.array([*[None] * len(asked), stats], pa.list_(pa.int64()))}
    )


def list_weights(
    least: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Unpack weight payloads into one row per n-gram, keeping those with ``least`` or more occurrences."""
    for row in _rows(batches):
        ngrams, occurrences, weights = _unpack_keyed(row["parcel"])
        weights_batch = pa.record_batch(
            {
                "gram": ngrams.view(np.int64),
                "occurrences": occurrences,
                "weight": weights,
            }
        )
        yield weights_batch.filter(occurrences >= least)


def ask_weights(
    order: int,
    n_ranges: int,
    served: range,
    replicated: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For n-grams in the ``served`` hash ranges, sum the broadcast weights per text and emit queries for the rest."""
    for batch in chunk_batches(batches):
        text_ids, texts = np.asarray(batch["text_id"]), batch["text"]
        sizes = np.asarray(pc.binary_length(texts).fill_null(0))
        chunks = [
            _extract_ngrams_in_ranges(order, n_ranges, served, texts, rows)
            for rows in slices_by_size(sizes, _CACHED_BYTES)
        ]
        ngrams, text_indices, n_tokens = map(np.concatenate, zip(*chunks, strict=True))
        sort_indices = _argsort_hashes(ngrams)
        ngrams, text_indices = ngrams[sort_indices], text_indices[sort_indices]
        offsets = run_offsets(ngrams, text_indices)
        ngrams, text_indices, counts = (
            ngrams[offsets[:-1]],
            text_indices[offsets[:-1]],
            np.diff(offsets),
        )

        matched_indices, weights = _lookup_weights(*replicated.value, ngrams)
        sums = _sum_by_index(
            text_indices[matched_indices],
            weights * counts[matched_indices],
            len(text_ids),
        )
        sums_payload = pack_arrays(
            text_ids, sums, (n_tokens - 1).clip(0), np.ones_like(text_ids)
        )
        arbitrary_range = np.array([served[text_ids[0] % len(served)]], np.int32)
        yield _add_label_columns(
            pa.record_batch({"hash_range": arbitrary_range, "parcel": [sums_payload]}),
            role=SETTLED,
        )
        yield _build_query_payloads(
            n_ranges,
            *[
                np.delete(column, matched_indices)
                for column in (ngrams, text_ids[text_indices], counts)
            ]
        )


def add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a hash range's partial ``weight`` sum for each text. Its ``WEIGHTS`` payloads must arrive first."""
    parts, weight_table = [], None
    for row in _rows(batches):
        if row["role"] == WEIGHTS:
            parts.append(_unpack_keyed(row["parcel"])[::2])
        elif row["role"] == SETTLED:
            yield _build_text_sums_batch(*unpack(row["parcel"]))
        elif parts:
            weight_table = weight_table or _sum_by_key(
                *map(np.concatenate, zip(*parts, strict=True))
            )
            ngrams, text_indices, text_ids, counts = _unpack_keyed(row["parcel"])
            matched_indices, weights = _lookup_weights(*weight_table, ngrams)
            sums = _sum_by_index(
                text_indices[matched_indices],
                weights * counts[matched_indices],
                len(text_ids),
            )
            yield _build_text_sums_batch(
                text_ids, sums, np.zeros_like(text_ids), np.zeros_like(text_ids)
            ).filter(sums != 0)
    release_unused_memory()


def _build_text_sums_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["text_id", "weight", "n_words", "copies"])


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets, appending an end marker to each text that has words."""
    words = split_words(texts)
    has_words = words.counts > 0
    return np.insert(
        words.hashes(), words.offsets[1:][has_words], _END
    ), lengths_to_offsets(words.counts + has_words)


def _extract_ngrams_in_ranges(
    order: int, n_ranges: int, served: range, texts: pa.Array, rows: slice
) -> tuple[np.ndarray, ...]:
    """Return the n-grams of ``texts[rows]`` in the ``served`` ranges, their row indices, and per-row token counts."""
    tokens, offsets = _tokenize(texts[rows])
    n_tokens = np.diff(offsets)
    token_rows = parent_indices(n_tokens)
    non_empty_rows = np.flatnonzero(n_tokens)

    def is_in_served_ranges(hashes: np.ndarray) -> np.ndarray:
        ranges = assign_hash_ranges(hashes, n_ranges)
        return (served.start <= ranges) & (ranges < served.stop)

    parts = []
    for hashes in ngram_hashes(tokens, offsets, order):
        selected_indices = np.flatnonzero(is_in_served_ranges(hashes))
        parts.append((hashes[selected_indices], token_rows[selected_indices]))
    # The empty context applies to every token; each start-marker context applies only to a text's first token.
    markers = np.array([start_marker_hash(n) for n in range(order)], np.uint64)
    for n in np.flatnonzero(is_in_served_ranges(markers)):
        marker_rows = non_empty_rows if n else token_rows
        parts.append((np.full(len(marker_rows), markers[n]), marker_rows))
    ngrams, text_indices = map(np.concatenate, zip(*parts, strict=True))
    return ngrams, text_indices + rows.start, n_tokens


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash n-grams consistently with :func:`starcast.llm.words.ngram_hashes`."""
    hashes = words[0]
    for n, word in enumerate(words[1:], 2):
        hashes = mix64(hashes * GOLDEN_RATIO_64 + word)
        hashes[word == _START] = start_marker_hash(n)
    return hashes


def _build_levels(words: np.ndarray, occurrences: np.ndarray) -> list[_NgramLevel]:
    """Build one level per order from the distinct highest-order n-grams, returning unigrams first."""
    counts, levels = occurrences, []
    while len(words) > 1:
        first_indices, group_ids = _factorize_keys(_hash_ngrams(words[1:]))
        levels.insert(0, _NgramLevel(words, counts, occurrences, group_ids))
        words = words[1:, first_indices]
        counts = np.bincount(group_ids)
        occurrences = _sum_by_index(group_ids, occurrences, len(first_indices))
    return [_NgramLevel(words, counts, occurrences, None), *levels]


def _count_of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(counts.clip(max=5), minlength=5)[1:5].tolist()


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return stable sort indices. Two radix passes over the high 32 bits make the final sort nearly free."""
    sort_indices = np.argsort((hashes >> 32).astype(np.uint16), kind="stable")
    sort_indices = sort_indices[
        np.argsort((hashes >> 48).astype(np.uint16)[sort_indices], kind="stable")
    ]
    return sort_indices[np.argsort(hashes[sort_indices], kind="stable")]


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in ascending key order, and each key's group id (inverse index)."""
    sort_indices = _argsort_hashes(keys)
    is_first = is_run_start(keys[sort_indices])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[sort_indices] = np.cumsum(is_first) - 1
    return sort_indices[is_first], group_ids


def _sum_by_index(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values.astype(np.int64, copy=False))
    return sums


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    first_indices, group_ids = _factorize_keys(keys)
    return [
        keys[first_indices],
        *[_sum_by_index(group_ids, column, len(first_indices)) for column in columns],
    ]


def _merge_ngram_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    words, occurrences = map(np.hstack, zip(*parts, strict=True))
    first_indices, group_ids = _factorize_keys(_hash_ngrams(words))
    return words.take(first_indices, axis=1), _sum_by_index(
        group_ids, occurrences, len(first_indices)
    )


def _lookup_weights(
    sorted_keys: np.ndarray, weights: np.ndarray, ngrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and weights of the ``ngrams`` found in ``sorted_keys``, which must be ascending."""
    positions = np.searchsorted(sorted_keys, ngrams)
    matched_indices = (
        np.flatnonzero(sorted_keys.take(positions, mode="clip") == ngrams)
        if len(sorted_keys)
        else positions[:0]
    )
    return matched_indices, weights[positions[matched_indices]]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 16):
            yield from batch[start : start + 16].to_pylist()


def _build_range_payloads(
    ranges: np.ndarray, pack_slice: Callable[[slice], bytes]
) -> pa.RecordBatch:
    """Build one payload for each run of equal values in ``ranges``."""
    offsets = run_offsets(ranges)
    payloads = pa.array(
        [pack_slice(slice(start, end)) for start, end in pairwise(offsets)], pa.binary()
    )
    return pa.record_batch(
        {"hash_range": ranges[offsets[:-1]].astype(np.int32), "parcel": payloads}
    )


def _add_label_columns(batch: pa.RecordBatch, **labels: int) -> pa.RecordBatch:
    for name, label in labels.items():
        batch = batch.append_column(
            name, pa.array(np.full(len(batch), label, np.int32))
        )
    return batch


def _build_ngram_payloads(
    n_shards: int, words: np.ndarray, occurrences: np.ndarray
) -> pa.RecordBatch:
    shards = assign_hash_ranges(_hash_ngrams(words[-2:]), n_shards)
    sort_indices = np.argsort(
        shards.astype(np.min_scalar_type(n_shards)), kind="stable"
    )
    return _build_range_payloads(
        shards[sort_indices],
        lambda run: _pack_ngrams(
            words.take(sort_indices[run], 1), occurrences[sort_indices[run]]
        ),
    )


def _build_keyed_payloads(
    n_ranges: int, keys: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    return _build_range_payloads(
        assign_hash_ranges(keys, n_ranges),
        lambda run: _pack_keyed(*[column[run] for column in (keys, *columns)]),
    )


def _build_weight_payloads(
    n_ranges: int, ngrams: np.ndarray, occurrences: np.ndarray, log_weights: np.ndarray
) -> pa.RecordBatch:
    sort_indices = _argsort_hashes(ngrams)
    return _build_keyed_payloads(
        n_ranges,
        ngrams[sort_indices],
        occurrences[sort_indices],
        np.rint(log_weights[sort_indices] / FIXED_POINT_UNIT).astype(np.int64),
    )


def _build_query_payloads(
    n_ranges: int, ngrams: np.ndarray, text_ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    def pack_slice(run: slice) -> bytes:
        return _pack_keyed(ngrams[run], *pd.factorize(text_ids[run]), counts[run])

    return _add_label_columns(
        _build_range_payloads(assign_hash_ranges(ngrams, n_ranges), pack_slice),
        role=QUESTIONS,
    )


def _pack_keyed(keys: np.ndarray, *columns: np.ndarray) -> bytes:
    """Serialize ascending keys and their columns, delta-encoding the keys to save space."""
    return pack_arrays(np.diff(keys, prepend=np.uint64(0)), *columns)


def _unpack_keyed(payload: bytes) -> list[np.ndarray]:
    deltas, *columns = unpack(payload)
    return [np.cumsum(deltas.view(np.uint64)), *columns]


def _pack_ngrams(words: np.ndarray, occurrences: np.ndarray) -> bytes:
    return pack_arrays(*pd.factorize(words.ravel()), occurrences)


def _unpack_ngrams(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    codes, vocabulary, occurrences = unpack(payload)
    return vocabulary.view(np.uint64)[codes].reshape(-1, len(occurrences)), occurrences
