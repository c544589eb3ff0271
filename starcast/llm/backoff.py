"""Document scoring with a stupid-backoff n-gram model of the whole corpus.

A word's score is the count of the longest known n-gram ending in it, divided by the count of that n-gram's
context and multiplied by a fixed factor per backoff step (Brants et al., "Large Language Models in
Machine Translation"). The counts are hash-partitioned and joined to every n-gram of every document by
:mod:`starcast.llm.count_join`, without pruning.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import list_sums, run_offsets, stable_argsort
from starcast.llm.corpus import text_bytes
from starcast.llm.count_join import CountSpec, exchange_rows, join_counts
from starcast.llm.count_parcels import exchange_parcels
from starcast.llm.words import ngram_hashes, lag_values, split_words, start_marker_hash

ORDER = 3
BACKOFF = 0.4

_BYTES_PER_WORD = 6


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = BACKOFF,
    as_rows: bool = False,
) -> DataFrame:
    """Score each document under a stupid-backoff n-gram model.

    Text is split on whitespace and ASCII-lowercased. The context of the first words is padded with start
    markers. An out-of-vocabulary word backs off one more step, to 1 / (corpus word count + 1).

    Args:
        docs: The documents to score. Columns other than ``doc_id`` and ``text`` are ignored.
        corpus: The texts to count n-grams in. Defaults to leave-one-out scoring, where each document is
            scored against all other rows of ``docs``, including its duplicates.
        order: The maximum n-gram length.
        backoff: The factor applied for each context word dropped.
        as_rows: Shuffle one row per n-gram even if the corpus is small enough for cheaper packed parcels.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``n_matched`` (words matched at the full order),
        ``n_unknown``, the total ``log10_score`` and ``log10_per_word``. Null or empty text has no words, a total of 0
        and a null mean. Empty input yields no rows. Each text is held in memory at about 40 times its size.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.lit(corpus is None).alias("counts"),
        F.lit(True).alias("scored"),
    )
    if corpus is not None:
        rows = rows.union(corpus.select(F.lit(None), "text", F.lit(True), F.lit(False)))
    count_spec = CountSpec(
        partial(_extract_ngram_counts, order),
        partial(_score_batch, order, backoff),
        "doc_id bigint, n_words bigint, n_matched bigint, n_unknown bigint, log10_score double",
        # Each n-gram order above one takes about as much space as the corpus itself.
        passes=max(order - 1, 1),
    )
    n_keys = F.floor(text_bytes() * order / _BYTES_PER_WORD)
    scored = join_counts(
        rows, n_keys, count_spec, exchange_rows if as_rows else exchange_parcels
    )
    return scored.df.withColumn(
        "log10_per_word", F.try_divide("log10_score", "n_words")
    )


def _extract_ngram_counts(
    order: int, rows: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and count increments for all n-grams by length, then for the word and non-empty document totals."""
    words = split_words(rows["text"])
    in_corpus = np.asarray(rows["counts"])
    total_keys = np.array([start_marker_hash(0), start_marker_hash(1)], np.uint64)
    keys = np.concatenate(
        [*ngram_hashes(words.hashes(), words.offsets, order), total_keys]
    )
    lengths = words.counts * in_corpus
    increments = np.append(
        np.tile(np.repeat(in_corpus, words.counts), order),
        [lengths.sum(), np.sum(lengths > 0)],
    )
    return keys, increments[:, None]


def _score_batch(
    order: int, backoff: float, rows: pa.RecordBatch, totals: np.ndarray
) -> pa.RecordBatch:
    words = split_words(rows["text"])
    doc_indices = words.text_of_word
    in_corpus = np.asarray(rows["counts"])[doc_indices]
    total_words, total_docs = totals[-2:, 0]
    is_first_word = lag_values(doc_indices, words.offsets, -1) < 0

    context_count = total_words - in_corpus * words.counts[doc_indices]
    scores = backoff**order / (context_count + 1)
    matched_order = np.zeros(len(doc_indices), np.int8)
    ngrams = ngram_hashes(words.hashes(), words.offsets, order)
    for n, total in enumerate(totals[:-2].reshape(order, len(doc_indices)), 1):
        count = total - in_corpus * _count_within_document(ngrams[n - 1], doc_indices)
        known = np.flatnonzero(count > 0)
        scores[known] = (
            backoff ** (order - n)
            * count[known]
            / np.maximum(context_count, count)[known]
        )
        matched_order[known] = n
        context_count = np.where(
            is_first_word, total_docs - in_corpus, np.roll(count, 1)
        )

    columns = {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "n_matched": list_sums(matched_order == order, words.offsets),
        "n_unknown": list_sums(matched_order == 0, words.offsets),
        "log10_score": list_sums(np.log10(scores), words.offsets),
    }
    return pa.record_batch(columns).filter(rows["scored"])


def _count_within_document(ngrams: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    sort_order = stable_argsort(ngrams)
    run_lengths = np.diff(run_offsets(ngrams[sort_order], doc_indices[sort_order]))
    counts = np.empty(len(ngrams), np.int64)
    counts[sort_order] = np.repeat(run_lengths, run_lengths)
    return counts
