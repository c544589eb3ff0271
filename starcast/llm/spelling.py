"""Group spelling variants in a vocabulary by finding all word pairs at edit distance 1.

A word has hundreds of single-edit neighbours per letter, but only a few once its letters are hashed to a small
alphabet (Boytsov, "Indexing Methods for Approximate Dictionary Searching"). This *alphabet reduction* never
increases the edit distance. Candidate pairs are found by generating the full neighbourhood of each reduced word and
joining it to the reduced vocabulary, then verified against the original spellings.

The join key is a polynomial hash of the reduced word, from which each neighbour's hash is derived in constant time.
Hash collisions only add candidates to verify.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from starcast.llm.sieve import bloom_join
from starcast.llm.words import (
    to_binary_array,
    flatten_to_bytes,
    chunk_batches,
    split_by_mask,
)
from starcast.operators.lookup import lookup
from starcast.operators.skew import salted_join
from starcast.session import short_lived_shuffles, get_shuffle_partitions
from starcast.sources.tables import (
    Table,
    drop_scratch_tables,
    store,
    materialize_result,
)

MIN_WORD_LETTERS = 5
MIN_WORD_COUNT = 3
# A word is a variant of a neighbour that is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 2
ALPHABET_SIZE = 8

# Lead byte of the two-byte UTF-8 sequences for U+00C0 to U+00FF.
_LATIN_LEAD_BYTE = 0xC3
_LETTERS_PER_CHUNK = 2**16
_HASH_BASE_INVERSE = pow(GOLDEN_RATIO_64, -1, 2**64)


def extract_words(docs: DataFrame, min_letters: int = MIN_WORD_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_letters`` letters, lowercasing A to Z.

    Letters are the ASCII letters plus U+00C0 to U+00FF. Null and empty texts yield no words, and duplicate rows are
    not removed. Other columns are ignored. Each text is processed whole, using about 20 times its size in memory.
    """
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(
        partial(_tokenize_batches, min_letters), "doc_id bigint, word string"
    )


def count_words(
    words: DataFrame,
    min_letters: int = MIN_WORD_LETTERS,
    min_count: int = MIN_WORD_COUNT,
) -> DataFrame:
    """Return each ``word`` that meets the length and frequency thresholds, with its occurrence count ``n``."""
    counts_df = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts_df.where(
        (F.col("n") >= min_count) & (F.length("word") >= min_letters)
    )


def group_spellings(
    vocabulary: DataFrame,
    min_ratio: float = MIN_FREQUENCY_RATIO,
    symbols: int = ALPHABET_SIZE,
) -> DataFrame:
    """Map each likely misspelling to its much more frequent canonical form.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point.

    Args:
        vocabulary: ``word`` and its count ``n``. Counts of duplicate words are summed. Words that are null or
            empty, or whose count is not positive, are dropped, so the result may be empty. Other columns are ignored.
        min_ratio: Minimum ratio of the form's count to the word's count. Must be greater than 1.
        symbols: Size of the reduced alphabet, up to 255. Affects performance only: more symbols mean more
            neighbours to generate and fewer candidates to verify, which suits a denser vocabulary.

    Returns:
        ``word``; its ``form``, the most frequent neighbour if it meets ``min_ratio``, with ties broken by code point
        order; the ``root`` at the end of the chain of forms; ``n``; the neighbour count ``n_near``; and ``form_n``.
    """
    if min_ratio <= 1 or not 1 <= symbols <= 255:
        raise ValueError(
            f"The ratio must be above 1 and the symbols from 1 to 255, not {min_ratio} and {symbols}"
        )

    def build() -> DataFrame:
        counts_df = (
            vocabulary.groupBy("word")
            .agg(F.sum("n").cast("bigint").alias("n"))
            .where("word != '' AND n > 0")
        )
        words_df = store(
            counts_df.mapInArrow(
                partial(_reduce_alphabet, symbols),
                "word string, n long, reduced binary, key long",
            )
        ).df
        top_neighbour = F.min(F.struct(-F.col("other_n"), "other"))["other"].alias(
            "form"
        )
        neighbours_by_word = _find_one_edit_pairs(words_df, symbols).groupBy("word")
        neighbour_stats_df = neighbours_by_word.agg(
            F.count("*").alias("n_near"),
            F.max("other_n").alias("form_n"),
            top_neighbour,
        )
        is_variant = F.col("form_n") >= min_ratio * F.col("n")
        form_columns = {
            name: F.when(is_variant, F.col(name)) for name in ("form", "form_n")
        }
        forms_df = (
            words_df.select("word", "n")
            .join(neighbour_stats_df, "word", "left")
            .withColumns(form_columns)
            .fillna(0, "n_near")
        )
        return _resolve_roots(forms_df).select(
            "word", "form", "root", "n", "n_near", "form_n"
        )

    with short_lived_shuffles(vocabulary.sparkSession):
        return materialize_result(vocabulary.sparkSession, build).df


def _find_one_edit_pairs(words_df: DataFrame, symbols: int) -> DataFrame:
    """Return all ``word`` and ``other`` pairs at edit distance 1, with the count of ``other``."""
    spark = words_df.sparkSession
    reduced_df = store(words_df.select("key", "reduced").distinct()).df
    keys_table = store(
        reduced_df.select(F.col("key").alias("other_key")).distinct(), "other_key"
    )
    # The input is small but compute-heavy, so repartition regardless of its size.
    repartitioned_df = reduced_df.repartition(get_shuffle_partitions(spark), "key")
    candidate_keys_df = repartitioned_df.mapInArrow(
        partial(_generate_edit_candidates, symbols), "key bigint, other_key bigint"
    )
    matches_df = (
        bloom_join(candidate_keys_df, keys_table, "semi")
        .groupBy("key")
        .agg(F.collect_set("other_key").alias("other_keys"))
    )

    probes_df = lookup(words_df.select("word", "key"), store(matches_df, "key"))
    exploded_df = store(probes_df.select("word", "other_keys")).df.select(
        "word", F.explode("other_keys").alias("other_key")
    )
    others_df = words_df.selectExpr("key AS other_key", "word AS other", "n AS other_n")
    candidates_df = salted_join(exploded_df, others_df, "other_key")
    return candidates_df.where(
        "word != other AND levenshtein(word, other, 1) = 1"
    ).drop("other_key")


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Add each word's ``root`` by pointer jumping. Chains are short as counts rise along them; each pass halves them."""
    current = store(forms_df.withColumn("root", F.coalesce("form", "word")))
    while True:
        next_roots_df = current.df.where("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined_df = lookup(
            current.df, Table(next_roots_df, ("root",), current.n_rows, current.n_bytes)
        )
        updates = {
            "root": F.coalesce("further", "root"),
            "has_moved": F.isnotnull("further"),
        }
        previous = current
        current = store(
            joined_df.withColumns(updates).drop("further"),
            n_moved=F.count_if("has_moved"),
        )
        drop_scratch_tables(previous)
        if not current.metrics["n_moved"]:
            return current.df


def _tokenize_batches(
    min_letters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, limit=4 * _LETTERS_PER_CHUNK):
        data, byte_offsets = flatten_to_bytes(batch["text"])
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        is_lead_byte = data == _LATIN_LEAD_BYTE
        words = split_by_mask(
            data,
            byte_offsets,
            (data - ord("a") < 26) | is_lead_byte | np.roll(is_lead_byte, 1),
        )
        n_multibyte = list_sums(is_lead_byte, np.append(words.starts, len(data)))
        valid_idx = np.flatnonzero(words.lengths - n_multibyte >= min_letters)
        word_bytes = to_binary_array(
            data[concat_ranges(words.starts[valid_idx], words.lengths[valid_idx])],
            lengths_to_offsets(words.lengths[valid_idx]),
        )
        yield batch.select(["doc_id"]).take(
            words.text_of_word[valid_idx]
        ).append_column("word", word_bytes.view(pa.string()))


def _reduce_alphabet(
    symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "word", _LETTERS_PER_CHUNK):
        code_points = np.frombuffer(
            "".join(batch["word"].to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        reduced = 1 + ((code_points * GOLDEN_RATIO_64 >> 32) * symbols >> 32)
        offsets = lengths_to_offsets(np.asarray(pc.utf8_length(batch["word"])))
        keys = list_sums(reduced * _hash_powers(offsets), offsets).view(np.int64)
        columns = [
            *batch.columns,
            to_binary_array(reduced.astype(np.uint8), offsets),
            keys,
        ]
        yield pa.record_batch(columns, ["word", "n", "reduced", "key"])


def _generate_edit_candidates(
    symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "reduced", _LETTERS_PER_CHUNK):
        for keys, neighbour_keys in _single_edit_hashes(
            *flatten_to_bytes(batch["reduced"]), symbols
        ):
            yield pa.record_batch(
                {"key": keys.view(np.int64), "other_key": neighbour_keys.view(np.int64)}
            )


def _single_edit_hashes(
    reduced: np.ndarray, offsets: np.ndarray, symbols: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned arrays pairing each word's hash with that of every distinct string within edit distance 1."""
    powers = _hash_powers(offsets)
    word_idx = parent_indices(np.diff(offsets))
    terms = reduced * powers
    keys = list_sums(terms, offsets)
    prefix_sums = np.cumsum(terms)
    word_keys = keys[word_idx]
    suffix_sums = prefix_sums[offsets[1:] - 1][word_idx] - prefix_sums
    yield keys, keys
    is_first_in_run = is_run_start(word_idx, reduced)
    yield word_keys[is_first_in_run], (
        word_keys - suffix_sums - terms + suffix_sums * _HASH_BASE_INVERSE
    )[is_first_in_run]
    insertion_base = word_keys - suffix_sums + suffix_sums * GOLDEN_RATIO_64
    for symbol in range(1, symbols + 1):
        differs = reduced != symbol
        yield word_keys[differs], (word_keys - terms + symbol * powers)[differs]
        yield word_keys[differs], (insertion_base + symbol * powers * GOLDEN_RATIO_64)[
            differs
        ]
        yield keys, keys * GOLDEN_RATIO_64 + symbol


def _hash_powers(offsets: np.ndarray) -> np.ndarray:
    """Return the hash base raised to each letter's position within its word, for concatenated words."""
    positions = concat_ranges(0, np.diff(offsets))
    powers = np.cumulative_prod(
        np.full(positions.max(), GOLDEN_RATIO_64, np.uint64), include_initial=True
    )
    return powers[positions]
