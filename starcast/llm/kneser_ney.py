"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a sharded table.

Given a count c, its discount D and the backoff weight g(h) of the context h,

    P(w | h) = (c(h w) - D) / c(h *) + g(h) P(w | h without its first word).

The highest order uses raw counts, and lower orders use continuation counts (distinct preceding words). The
recursion ends in a uniform distribution over the vocabulary plus one unknown word.

The log probability decomposes into a sum: log g for each known context, a gain for each known n-gram, and a
constant. Each n-gram therefore gets one weight, and a text's log probability is the sum of the weights of its
n-grams of all orders. Scoring is then a single inner join on the n-gram hash and a sum per document.

There are several n-grams per word, so one row each would take many times the disk space of the text. Instead they
are shuffled and stored as binary payloads, a few per hash range; see :mod:`starcast.llm.gram_shards`.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import gram_shards
from starcast.llm.gram_shards import SmoothingParams
from starcast.operators.lookup import lookup
from starcast.operators.reports import union_all
from starcast.session import short_lived_shuffles
from starcast.sources.tables import (
    Table,
    measure_table,
    drop_scratch_tables,
    store,
    materialize_result,
)

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# The most frequent n-grams would skew the join, so up to about this many are broadcast instead.
MAX_REPLICATED = 500_000
# Approximate amount of training text whose n-grams one task counts or looks up.
BYTES_PER_RANGE = 4_000_000
# Hash ranges are processed in this many passes, so only one pass's shuffle is on disk at a time.
N_PASSES = 4

_PAYLOAD_SCHEMA = "hash_range int, parcel binary"
# Sentinel log-frequency bucket that no n-gram reaches.
_BEYOND_ALL = 4 * 62


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted Kneser-Ney language model.

    Attributes:
        order: Maximum n-gram length.
        parts: Tables of weight payloads. An n-gram may have both a backoff weight as a context and its own weight.
        n_ranges: Number of hash ranges the payloads are partitioned into, a multiple of the number of passes.
    """

    order: int
    parts: tuple[Table, ...]
    n_ranges: int

    @property
    def weights(self) -> Table:
        """A table of each hashed ``gram``, its ``occurrences`` in the training text and its ``weight``.

        Includes the empty context and the n-grams made up only of start markers.
        """
        return measure_table(_aggregate_by_ngram(self._terms(least=1)), "gram")

    def perplexities(self, docs: DataFrame, *passthrough_cols: Column | str) -> Table:
        """Return ``passthrough_cols``, ``n_words`` and ``perplexity`` for each document.

        The end of the text is scored as one extra word. Perplexity is null for null texts and texts without
        words, and for all texts if the model was fitted on an empty corpus. Each pass rereads ``docs``, so it
        should be a scan or a materialized table.
        """
        spark = docs.sparkSession
        text_id = F.xxhash64("text").alias("text_id")

        def compute_perplexities() -> DataFrame:
            score_pass = partial(
                self._weigh,
                docs.select(text_id, "text"),
                spark.sparkContext.broadcast(self._replicated()),
            )
            partial_sums = union_all(
                store(score_pass(range_ids), "text_id").df
                for range_ids in _split_into_passes(self.n_ranges)
            )
            sums = partial_sums.groupBy("text_id").agg(
                F.max("n_words").alias("n_words"), F.sum("weight").alias("weight")
            )
            rows = store(
                docs.select(text_id, F.struct(*passthrough_cols).alias("carried"))
            ).df
            is_defined = (F.col("n_words") > 0) & F.lit(
                any(part.n_rows for part in self.parts)
            )
            perplexity = F.when(
                is_defined,
                F.exp(
                    -(F.col("weight") * gram_shards.FIXED_POINT_UNIT)
                    / (F.col("n_words") + 1)
                ),
            )
            return lookup(rows, store(sums, "text_id")).select(
                "carried.*", "n_words", perplexity.alias("perplexity")
            )

        with short_lived_shuffles(spark):
            return materialize_result(spark, compute_perplexities)

    @property
    def _parcels(self) -> DataFrame:
        return union_all(part.df for part in self.parts)

    def _terms(self, least: int) -> DataFrame:
        payloads = self._parcels.coalesce(self.n_ranges // N_PASSES)
        return payloads.mapInArrow(
            partial(gram_shards.list_weights, least),
            "gram long, occurrences long, weight long",
        )

    def _weigh(
        self, texts: DataFrame, broadcast_weights: Broadcast, range_ids: range
    ) -> DataFrame:
        """Return ``n_words`` and the total n-gram ``weight`` within the given hash ranges for each distinct text."""
        build_requests = partial(
            gram_shards.ask_weights,
            self.order,
            self.n_ranges,
            range_ids,
            broadcast_weights,
        )
        model_payloads = self._parcels.where(
            _is_in_range("hash_range", range_ids)
        ).withColumn("role", F.lit(gram_shards.WEIGHTS))
        payloads = model_payloads.coalesce(len(range_ids)).unionByName(
            texts.mapInArrow(build_requests, f"{_PAYLOAD_SCHEMA}, role int")
        )
        partitioned = payloads.repartitionById(
            len(range_ids), "hash_range"
        ).sortWithinPartitions("role")
        sums = partitioned.mapInArrow(
            gram_shards.add_weights,
            "text_id long, weight long, n_words long, copies long",
        )
        # Duplicate texts each contribute the same weight, so divide by the number of copies.
        weight = F.expr("sum(cast(weight AS decimal(19))) div sum(copies) AS weight")
        return sums.groupBy("text_id").agg(F.max("n_words").alias("n_words"), weight)

    def _replicated(self) -> tuple[np.ndarray, np.ndarray]:
        """Collect the hashes and weights of the most frequent n-grams for broadcast, sorted by ascending hash."""
        frequency_bucket = F.floor(F.log2("occurrences") * 4)
        cumulative_ngrams, min_bucket = 0, _BEYOND_ALL
        # An n-gram that occurred only once cannot be a hot key.
        for bucket, n_weights in sorted(
            self._terms(least=2).groupBy(frequency_bucket).count().collect(),
            reverse=True,
        ):
            # An n-gram has two weights unless it ends a text.
            cumulative_ngrams += n_weights / 2
            if cumulative_ngrams <= MAX_REPLICATED:
                min_bucket = bucket
        frequent = (
            _aggregate_by_ngram(self._terms(least=math.ceil(2 ** (min_bucket / 4))))
            .select("gram", "weight")
            .toArrow()
        )
        hashes = np.asarray(frequent["gram"]).view(np.uint64)
        sort_indices = np.argsort(hashes)
        return hashes[sort_indices], np.asarray(frequent["weight"])[sort_indices]


def fit_kneser_ney(texts: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Fit the model on a ``text`` column of any size, tokenized on whitespace with ASCII letters lowercased."""
    spark = texts.sparkSession
    with short_lived_shuffles(spark):
        corpus = store(texts.select("text").hint("rebalance"))
        ranges_per_pass = math.ceil(corpus.n_bytes / BYTES_PER_RANGE / N_PASSES)
        n_ranges = N_PASSES * max(
            ranges_per_pass, spark.sparkContext.defaultParallelism
        )
        ngram_payloads = corpus.df.mapInArrow(
            partial(gram_shards.deal_grams, order, n_ranges), _PAYLOAD_SCHEMA
        )
        by_shard = ngram_payloads.repartitionById(n_ranges, "hash_range").groupBy(
            "hash_range"
        )
        shard_counts = by_shard.applyInArrow(
            gram_shards.count_shard, "shard int, parcel binary, tally array<long>"
        )
        shards = store(
            shard_counts, "shard", **_count_of_counts_aggs(4 * (order - 1), "true")
        )
        drop_scratch_tables(corpus)

        requests = shards.df.mapInArrow(
            partial(gram_shards.ask_totals, n_ranges),
            f"{_PAYLOAD_SCHEMA}, n int, shard int",
        )
        by_range = requests.repartitionById(n_ranges, "hash_range").groupBy(
            "hash_range", "n"
        )
        schema = "hash_range int, n int, shard int, parcel binary, tally array<long>"
        totals = store(
            by_range.applyInArrow(gram_shards.add_totals, schema),
            "shard",
            **_count_of_counts_aggs(7, "n = 1"),
        )
        return KneserNeyModel(
            order, _compute_weight_tables(shards, totals, n_ranges), n_ranges
        )


def estimate_discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * ratio * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _compute_weight_tables(
    shards: Table, totals: Table, n_ranges: int
) -> tuple[Table, ...]:
    """Compute the model's weight tables, dropping each count table as soon as it is no longer needed."""
    higher_order_stats, unigram_stats = (
        [table.metrics[str(i)] or 0 for i in range(len(table.metrics))]
        for table in (shards, totals)
    )
    n1, n2, _, _, vocab_size, total, occurrences = unigram_stats
    count_of_counts = np.reshape(
        unigram_stats[:4] + higher_order_stats, (-1, 4)
    ).tolist()
    discounts = np.array(
        [estimate_discounts(dict(enumerate(counts, 1))) for counts in count_of_counts]
    )
    smoothing = SmoothingParams(
        discounts,
        1 / (vocab_size + 1),
        total,
        discounts[0] @ [n1, n2, vocab_size - n1 - n2],
    )

    def compute_shard_gains(shard: pa.Table, shard_totals: pa.Table) -> pa.Table:
        return smoothing.of_shard(n_ranges, shard, shard_totals)

    def compute_pass_gains(range_ids: range) -> DataFrame:
        pass_dfs = (
            table.df.drop("tally").where(_is_in_range("shard", range_ids))
            for table in (shards, totals)
        )
        grouped_shards, grouped_totals = (
            df.repartitionById(len(range_ids), "shard").groupBy("shard")
            for df in pass_dfs
        )
        return grouped_shards.cogroup(grouped_totals).applyInArrow(
            compute_shard_gains, _PAYLOAD_SCHEMA
        )

    remaining_weights = totals.df.where("shard IS NULL").mapInArrow(
        partial(smoothing.of_totals, n_ranges), _PAYLOAD_SCHEMA
    )
    if vocab_size:
        remaining_weights = remaining_weights.union(
            remaining_weights.sparkSession.createDataFrame(
                smoothing.of_empty_context(n_ranges, occurrences)
            )
        )
    parts = [
        store(compute_pass_gains(range_ids), "hash_range")
        for range_ids in _split_into_passes(n_ranges)
        if higher_order_stats
    ]
    drop_scratch_tables(shards)
    parts.append(store(remaining_weights, "hash_range"))
    drop_scratch_tables(totals)
    return tuple(parts)


def _count_of_counts_aggs(length: int, where: str) -> dict[str, Column]:
    return {
        str(i): F.expr(f"sum(if({where}, tally[{i}], NULL))") for i in range(length)
    }


def _split_into_passes(n_ranges: int) -> list[range]:
    return [
        range(n_ranges * i // N_PASSES, n_ranges * (i + 1) // N_PASSES)
        for i in range(N_PASSES)
    ]


def _is_in_range(column: str, range_ids: range) -> Column:
    return F.col(column).between(range_ids[0], range_ids[-1])


def _aggregate_by_ngram(terms: DataFrame) -> DataFrame:
    return terms.groupBy("gram").agg(
        F.max("occurrences").alias("occurrences"), F.sum("weight").alias("weight")
    )
