"""Detect benchmark test items that have leaked into training documents.

Questions and answers are indexed separately with BM25. Documents are split into passages with 50% overlap, and each
passage is run as a query with all its terms. Terms are word bigrams, because any passage shares so many unigrams with
an item that they are not selective. Each field's weights are normalized by the lowest score a leak could produce, so a
single threshold prunes as much as possible with no false negatives. A bag of terms mostly ignores word order, so each
candidate item is then verified by measuring the word n-gram overlap of its question and answer with the passage.
"""

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starcast.functions.arrays import (
    to_list_array,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    slices_by_size,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from starcast.llm.corpus import ROW_KEY, to_keyed_rows, row_key, text_bytes
from starcast.llm.sieve import bloom_join
from starcast.llm.wand import Bm25Index, Searcher
from starcast.llm.words import TokenizedTexts, map_in_chunks, ngram_hashes, split_terms
from starcast.operators.reports import union_all
from starcast.sources.tables import Table, store, materialize_result, stored_briefly

# Maximum benchmark bytes per index, since each index is broadcast. Larger benchmarks are sharded,
# and the documents are scanned once per shard.
MAX_INDEX_BYTES = 8_000_000

_ITEM_BYTES = 64
_TERM_WORDS = 2
# Approximate batch size, in words, for verifying candidate items.
_VERIFIED_WORDS = 2**19
# Floating-point tolerance, so that a field scoring exactly its minimum is still retrieved.
_ROUNDING = 1e-9
_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "score": pa.float64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for leak detection.

    Attributes:
        min_score: Additional threshold on a question's or answer's BM25 score, as a fraction of its self-match
            score. 0 disables this check.
        ngram: The n-gram size. An item's word overlaps if it is part of an n-gram that also occurs in the passage.
        min_overlap: Minimum fraction of overlapping words in either the question or the answer.
        min_words: Minimum number of overlapping words across the whole item. Smaller overlaps occur by chance.
        stride: Number of words between passage starts; each passage is two strides long. A question or answer longer
            than this needs only ``min_overlap * stride`` overlapping words.
    """

    min_score: float = 0.0
    ngram: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    stride: int = 256


DEFAULT_SETTINGS = LeakSettings()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = DEFAULT_SETTINGS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column listing the test items found in each text, and a ``contaminated`` flag.

    Matching ignores case and punctuation. Each leak contains the ``item_id`` plus the ``score``, ``question_overlap``
    and ``answer_overlap`` of the first passage with the most overlapping words. An overlap is null if its field has
    no words. Duplicate rows get the same leaks, and items are deduplicated. The list is empty if the text is null or
    empty, or if there are no items. Existing ``leaks`` and ``contaminated`` columns are overwritten.

    Each text is held in memory in full, at roughly 20 times its size. With a single index, the documents are not
    shuffled; with several, the leaks are joined back to them on ID and text.

    Args:
        items: ``item_id``, ``question`` and ``answer``, any of which may be null.
    """
    distinct_items_df = items.select(
        F.col("item_id").cast("bigint"), "question", "answer"
    ).distinct()
    with stored_briefly(
        _build_indexes(distinct_items_df, settings, max_index_bytes)
    ) as indexes:
        shards = sorted(shard for (shard,) in indexes.select("shard").collect())
        if len(shards) > 1:
            result_df = _join_leaks(
                docs, _search_all_shards(docs, indexes, shards, settings)
            )
        else:
            result_df = docs.withColumn(
                "leaks",
                (
                    _search_shard(_broadcast_index(indexes, *shards), settings)
                    if shards
                    else _empty_leaks()
                ),
            )
    return result_df.withColumn("contaminated", F.size("leaks") > 0)


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. The answer is the last sentence, or empty if there is only one."""
    question_end = F.length(F.regexp_extract("text", r"(?s)^.*[.?!]\s+(?=\S)", 0))
    split_position = F.when(question_end > 0, question_end).otherwise(F.length("text"))
    return items.withColumns(
        {
            "question": F.left("text", split_position),
            "answer": F.substr("text", split_position + 1),
        }
    )


def _assign_item_shards(items: DataFrame, max_bytes: int) -> Column:
    """Return a shard ID column, increasing the shard count until each holds at most ``max_bytes`` or a single item."""
    item_size = text_bytes("question") + text_bytes("answer") + _ITEM_BYTES
    n_shards = 1
    while True:
        shard = F.pmod(F.xxhash64(F.to_json(F.struct("*"))), F.lit(n_shards))
        grouped = items.select(shard.alias("shard"), item_size.alias("size")).groupBy(
            "shard"
        )
        shard_stats = grouped.agg(F.sum("size"), F.count("*")).collect()
        if all(
            n_bytes <= max_bytes or n_items == 1 for _, n_bytes, n_items in shard_stats
        ):
            return shard
        n_shards = max(
            2 * n_shards, sum(n_bytes for _, n_bytes, _ in shard_stats) // max_bytes + 1
        )


def _build_indexes(
    items: DataFrame, settings: LeakSettings, max_bytes: int
) -> DataFrame:
    """Build one serialized ``index`` per ``shard`` on the executors. Skip shards with no item long enough to leak."""

    def build_shard_index(shard_items: pa.Table) -> pa.Table:
        index = _ItemIndex.build(shard_items.drop_columns("shard"), settings)
        serialized = pa.array([index.to_bytes()] if index else [], pa.binary())
        return pa.table(
            {"shard": shard_items["shard"][: len(serialized)], "index": serialized}
        )

    sharded_df = items.withColumn("shard", _assign_item_shards(items, max_bytes))
    return sharded_df.groupBy("shard").applyInArrow(
        build_shard_index, "shard bigint, index binary"
    )


def _broadcast_index(indexes: DataFrame, shard: int) -> Broadcast:
    ((serialized,),) = indexes.where(F.col("shard") == shard).select("index").collect()
    return indexes.sparkSession.sparkContext.broadcast(serialized)


def _search_all_shards(
    docs: DataFrame, indexes: DataFrame, shards: list[int], settings: LeakSettings
) -> Table:
    """Search every shard and merge the leaks by row key. Only one index is on the executors at a time."""

    def search(shard: int) -> DataFrame:
        index_broadcast = _broadcast_index(indexes, shard)
        try:
            leaks_df = docs.select(
                *row_key(),
                F.lit(shard).alias("shard"),
                _search_shard(index_broadcast, settings).alias("leaks"),
            )
            return store(leaks_df.where(F.size("leaks") > 0)).df
        finally:
            index_broadcast.destroy()

    def merge_shard_results() -> DataFrame:
        # Deduplicate first: duplicate rows share a key and produce the same leaks.
        grouped = union_all(map(search, shards)).distinct().groupBy(*ROW_KEY)
        return grouped.agg(
            F.array_sort(F.flatten(F.collect_list("leaks"))).alias("leaks")
        )

    return materialize_result(docs.sparkSession, merge_shard_results, ROW_KEY)


def _join_leaks(docs: DataFrame, leaks: Table) -> DataFrame:
    row = F.col("row").withField("leaks", F.coalesce("leaks", _empty_leaks()))
    return (
        bloom_join(to_keyed_rows(docs), leaks, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _empty_leaks() -> Column:
    return F.array().cast(from_arrow_type(_LEAKS_TYPE))


def _search_shard(index_broadcast: Broadcast, settings: LeakSettings) -> Column:
    """Return a column with the sorted leaks found in each text for one shard of items."""

    @F.arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = _LeakFinder(_ItemIndex.from_bytes(index_broadcast.value), settings)
        return (map_in_chunks(finder.find, texts) for texts in batches)

    # Mark the UDF nondeterministic, or Spark evaluates it twice when the result is both filtered on and selected.
    return F.array_sort(leaks.asNondeterministic()(F.make_valid_utf8("text")))


@dataclass(frozen=True)
class _ItemIndex:
    """Search index for one shard of items. Field ``2 * n`` is the question of item ``n``, and ``2 * n + 1`` its answer.

    Attributes:
        postings: BM25 index with one entry per field used for retrieval, normalized by the entry's minimum score.
        field_of_entry: The field index of each entry.
        floors: The minimum score at which each entry is retrieved.
        item_ids: The ID of each item.
        lengths: The word count of each field.
        grams: The hash of the n-gram ending at each word across all fields, or 0 if none ends there.
    """

    postings: Bm25Index
    field_of_entry: np.ndarray
    floors: np.ndarray
    item_ids: pa.Array
    lengths: np.ndarray
    grams: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, settings: LeakSettings) -> "_ItemIndex | None":
        """Build an index over ``items``, or return None if no item has enough words to leak."""
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        texts = pa.concat_arrays(
            [items[name].combine_chunks() for name in ("question", "answer")]
        )
        words = split_terms(texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel()))
        required_words = _min_overlap_words(
            words.counts.reshape(-1, 2), settings
        ).ravel()
        indexed_fields = np.flatnonzero(required_words)
        if not len(indexed_fields):
            return None
        # A field shorter than the n-gram size must match in full.
        ngram_sizes = np.minimum(words.counts, settings.ngram)
        hashes = np.stack(ngram_hashes(words.hashes(), words.offsets, settings.ngram))
        n = ngram_sizes[words.text_of_word]
        ngrams = hashes[n - 1, np.arange(len(n))]
        ngrams[concat_ranges(1, words.counts) < n] = 0

        first_term_ends = np.minimum(ngram_sizes[indexed_fields], _TERM_WORDS) - 1
        term_counts = words.counts[indexed_fields] - first_term_ends
        terms = hashes[
            np.repeat(first_term_ends, term_counts),
            concat_ranges(words.offsets[indexed_fields] + first_term_ends, term_counts),
        ]
        postings = Bm25Index.build(terms, term_counts)
        min_scores = postings.lowest_scores(
            terms,
            term_counts,
            _min_matching_terms(
                required_words[indexed_fields], ngram_sizes[indexed_fields]
            ),
        )
        thresholds = min_scores.clip(settings.min_score) * (1 - _ROUNDING)
        return cls(
            postings.divided_by(thresholds),
            indexed_fields,
            thresholds,
            items["item_id"].combine_chunks(),
            words.counts,
            ngrams,
        )

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self) | {"postings": vars(self.postings)})

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "_ItemIndex":
        state = pickle.loads(serialized)
        return cls(**state | {"postings": Bm25Index(**state["postings"])})


def _min_overlap_words(lengths: np.ndarray, settings: LeakSettings) -> np.ndarray:
    """Return overlap thresholds, in words, for each question/answer pair. Every leak meets at least one of the two.

    A threshold of 0 means the field is not indexed. A field too short to be a leak by itself, such as "yes", would
    match most texts. It needs words from the longer field to reach ``min_words``, so that field is used for retrieval.
    """
    required_words = (
        np.floor(lengths.clip(max=settings.stride) * settings.min_overlap)
        .astype(int)
        .clip(1)
    )
    is_short_field = (np.arange(2) == lengths.argmin(axis=1, keepdims=True)) & (
        lengths < settings.min_words
    )
    required_words = np.where(
        is_short_field[:, ::-1],
        np.minimum(required_words, settings.min_words - lengths[:, ::-1]),
        required_words,
    )
    return required_words * (
        ~is_short_field
        & (lengths > 0)
        & (lengths.sum(axis=1, keepdims=True) >= settings.min_words)
    )


def _min_matching_terms(n_words: np.ndarray, ngram_sizes: np.ndarray) -> np.ndarray:
    """Return the minimum number of a field's terms that a passage matches when at least ``n_words`` words overlap.

    Overlapping runs are at least one n-gram long, and every word in a run except the first ends a bigram.
    """
    n_words = np.maximum(n_words, ngram_sizes)
    return n_words - n_words // ngram_sizes * (np.minimum(ngram_sizes, _TERM_WORDS) - 1)


class _LeakFinder:
    """Retrieves candidate items from one index and verifies them by n-gram overlap."""

    def __init__(self, index: _ItemIndex, settings: LeakSettings):
        self.index = index
        self.settings = settings
        self.searcher = Searcher(index.postings)
        self.offsets = lengths_to_offsets(index.lengths)
        self.gram_lengths = np.minimum(index.lengths, settings.ngram)
        self.gram_of_word, unique_ngrams = pd.factorize(index.grams)
        self.grams = pd.Index(unique_ngrams)
        self.term_lengths = np.unique(
            self.gram_lengths[index.field_of_entry].clip(max=_TERM_WORDS)
        )

    def find(self, texts: pa.Array) -> pa.Array:
        words = split_terms(texts)
        # Passage n spans word positions (n - 1) * stride to (n + 1) * stride, so each word is in two passages.
        n_passages = words.counts // self.settings.stride + 2
        first_passage = (
            np.repeat(lengths_to_offsets(n_passages)[:-1], words.counts)
            + concat_ranges(0, words.counts) // self.settings.stride
        )
        hashes = ngram_hashes(words.hashes(), words.offsets, self.settings.ngram)
        passage_idx, item_idx, scores = self._retrieve(
            *self._queries(words, hashes, first_passage)
        )
        passage_ngrams = self._grams_held(
            hashes,
            first_passage,
            np.bincount(passage_idx, minlength=n_passages.sum()) > 0,
        )
        lengths = self.index.lengths.reshape(-1, 2)[item_idx]
        overlap_counts = np.zeros_like(lengths)
        for batch_slice in slices_by_size(lengths.sum(axis=1), _VERIFIED_WORDS):
            overlap_counts[batch_slice] = self._n_overlapping(
                passage_idx[batch_slice], item_idx[batch_slice], passage_ngrams
            )
        meets_min_overlap = (overlap_counts > 0) & (
            overlap_counts / lengths.clip(1, self.settings.stride)
            >= self.settings.min_overlap
        )
        text_idx = parent_indices(n_passages)[passage_idx]
        total_overlap = overlap_counts.sum(axis=1)
        leak_idx = np.flatnonzero(
            meets_min_overlap.any(axis=1) & (total_overlap >= self.settings.min_words)
        )
        leak_idx = leak_idx[
            np.lexsort(
                [-total_overlap[leak_idx], item_idx[leak_idx], text_idx[leak_idx]]
            )
        ]
        leak_idx = leak_idx[is_run_start(text_idx[leak_idx], item_idx[leak_idx])]

        overlap_ratios = overlap_counts[leak_idx] / lengths[leak_idx].clip(1)
        overlap_cols = [
            pa.array(overlap_ratios[:, field], mask=lengths[leak_idx, field] == 0)
            for field in range(2)
        ]
        columns = [
            self.index.item_ids.take(item_idx[leak_idx]),
            pa.array(scores[leak_idx].clip(max=1.0)),
            *overlap_cols,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns, fields=list(_LEAKS_TYPE.value_type)),
            text_idx[leak_idx],
            len(texts),
        )

    def _queries(
        self, words: TokenizedTexts, hashes: list[np.ndarray], first_passage: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (passage, term) pairs for the terms that are present in the index.

        An n-gram is assigned to both passages of its last word: ``first_passage`` and the next one. A passage
        therefore also includes the terms of n-grams that start just before it.
        """
        passages, terms = [], []
        for n in self.term_lengths:
            term_idx = self.searcher.term_numbers(hashes[n - 1])
            end_positions = np.flatnonzero(term_idx >= 0)
            last_word_idx = (
                words.offsets[np.searchsorted(words.offsets, end_positions, "right")]
                - 1
            )
            n_passages = (
                first_passage[
                    np.minimum(end_positions + self.settings.ngram - n, last_word_idx)
                ]
                - first_passage[end_positions]
                + 2
            )
            passages.append(concat_ranges(first_passage[end_positions], n_passages))
            terms.append(np.repeat(term_idx[end_positions], n_passages))
        return np.concatenate(passages), np.concatenate(terms)

    def _grams_held(
        self,
        hashes: list[np.ndarray],
        first_passage: np.ndarray,
        has_candidates: np.ndarray,
    ) -> pd.Index:
        """Return ``passage_idx << 32 | ngram_idx`` keys for the benchmark n-grams in passages with candidate items."""
        end_positions = np.flatnonzero(
            has_candidates[first_passage] | has_candidates[first_passage + 1]
        )
        packed_keys = []
        for n in np.setdiff1d(self.gram_lengths, 0):
            ngram_idx = self.grams.get_indexer(hashes[n - 1][end_positions])
            passage_idx = first_passage[end_positions[ngram_idx >= 0]]
            ngram_idx = ngram_idx[ngram_idx >= 0]
            packed_keys += [
                passage_idx << 32 | ngram_idx,
                (passage_idx + 1) << 32 | ngram_idx,
            ]
        return pd.Index(np.concatenate(packed_keys)).unique()

    def _retrieve(
        self, passage_idx: np.ndarray, term_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return candidate (passage, item) pairs, each with the highest score among the item's fields."""
        passage_idx, entry_idx, scores = self.searcher.search(
            passage_idx, term_idx, threshold=1
        )
        order = np.lexsort([entry_idx, passage_idx])
        passage_idx = passage_idx[order]
        item_idx = self.index.field_of_entry[entry_idx[order]] // 2
        group_starts = run_offsets(passage_idx, item_idx)[:-1]
        return (
            passage_idx[group_starts],
            item_idx[group_starts],
            np.maximum.reduceat(
                (scores * self.index.floors[entry_idx])[order], group_starts
            ),
        )

    def _n_overlapping(
        self, passage_idx: np.ndarray, item_idx: np.ndarray, passage_ngrams: pd.Index
    ) -> np.ndarray:
        """Count the question words and answer words covered by a shared n-gram, for each (passage, item) pair."""
        field_idx = (2 * item_idx[:, None] + np.arange(2)).ravel()
        lengths = self.index.lengths[field_idx]
        parent_idx = parent_indices(lengths)
        lookup_keys = (
            passage_idx[parent_idx // 2] << 32
            | self.gram_of_word[concat_ranges(self.offsets[field_idx], lengths)]
        )
        end_positions = np.flatnonzero(passage_ngrams.get_indexer(lookup_keys) >= 0)
        n = self.gram_lengths[field_idx[parent_idx[end_positions]]]
        overlap_mask = np.zeros(len(lookup_keys), bool)
        overlap_mask[concat_ranges(end_positions - n + 1, n)] = True
        return list_sums(overlap_mask, lengths_to_offsets(lengths)).reshape(-1, 2)
