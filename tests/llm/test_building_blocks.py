import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions.arrays import mix64
from starcast.llm import components as graphs
from starcast.llm import count_join
from starcast.llm.corpus import sample_texts
from starcast.llm.count_parcels import exchange_parcels
from starcast.llm.words import split_terms, split_words
from tests.llm.support import (
    collect_multiset,
    find_connected_components,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import get_physical_plan


def decode_words(words):
    decoded = [
        words.data[start : start + n].tobytes().decode()
        for start, n in zip(words.starts, words.lengths, strict=True)
    ]
    return [
        decoded[offset : offset + n]
        for offset, n in zip(words.offsets, words.counts, strict=False)
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("abAÉé\x00 \t\n\x0b\x1c 🙂", max_size=40), min_size=2)
)
def test_word_splitting_and_hashing_match_string_reference(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        for text in texts[1:]
    ]
    assert decode_words(words) == expected
    all_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


def test_terms_ignore_case_and_punctuation():
    texts = pa.array(["¿ÉTÉ—“Don’t”, stop-NOW。", None, "..."])
    assert decode_words(split_terms(texts)) == [
        ["été", "don", "t", "stop", "now"],
        [],
        [],
    ]


@pytest.mark.parametrize("exchange", [count_join.exchange_rows, exchange_parcels])
def test_joins_counts_to_all_rows_across_blocks_and_key_ranges(
    shuffling_spark, monkeypatch, exchange
):
    monkeypatch.setattr(count_join, "KEYS_PER_GROUP", 100)
    df = shuffling_spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id * id % 1009) AS value"
    )

    def extract_keys(batch):
        values = np.asarray(batch["value"])
        return mix64(values.astype(np.uint64)), np.column_stack(
            [np.ones_like(values), values]
        )

    def attach_totals(batch, totals):
        return pa.record_batch(
            {
                "value": batch["value"],
                "n": totals[:, 0].copy(),
                "total": totals[:, 1].copy(),
            }
        )

    count_spec = count_join.CountSpec(
        extract_keys,
        attach_totals,
        "value long, n long, total long",
        n_counters=2,
        passes=2,
    )
    joined_df = count_join.join_counts(df, F.lit(1), count_spec, exchange).df
    assert collect_multiset(joined_df) == Counter(
        {(value, n, n * value): n for (value,), n in collect_multiset(df).items()}
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    shuffling_spark,
):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(299, leaf) for leaf in range(100, 299)],
        (50, 50),
        (60, 61),
    ]
    table = pa.table(list(zip(*edges, strict=True)), ["a", "b"])
    actual = dict(
        graphs.connected_components(shuffling_spark.createDataFrame(table)).df.collect()
    )
    assert actual == {
        node: min(component)
        for node, component in enumerate(find_connected_components(300, edges))
        if min(component) < node
    }


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    rng = random.Random(2)
    rows = [(n, make_random_text(rng, 20)) for n in range(600)] + make_edge_case_rows()
    labels_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "int(id % 10 = 6) AS label"
    )
    first, second = (
        collect_multiset(
            sample_texts(make_documents_df(spark, rows, n), labels_df, 8000)
        )
        for n in (1, 5)
    )
    assert first == second
    for label in (0, 1):
        assert (
            4000
            < sum(
                len(text.encode()) * n
                for (row_label, text), n in first.items()
                if row_label == label
            )
            <= 8000
        )


def test_sampling_does_not_shuffle_text_column(shuffling_spark):
    docs = shuffling_spark.range(100).selectExpr(
        "id AS doc_id", "repeat('a', int(id)) AS text"
    )
    sample = sample_texts(
        docs,
        shuffling_spark.range(50).selectExpr("id AS doc_id", "int(id % 2) AS label"),
        1000,
    )
    assert not re.search(r"\) Exchange\nInput .*\btext#", get_physical_plan(sample))
