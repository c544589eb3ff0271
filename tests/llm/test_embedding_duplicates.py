import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starcast.llm.embedding_duplicates import LshSettings, group_similar_vectors
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_multiset,
    find_connected_components,
    min_non_null,
)


def embeddings(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    )


def make_vector_with_similarity(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    noise = rng.normal(size=len(vector))
    noise -= noise @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(noise)


def find_duplicates_brute_force(rows):
    ids, vectors, labels = zip(*rows, strict=True)
    matrix = np.array(vectors, np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (matrix @ matrix.T >= 0.98) & np.equal.outer(labels, labels)
    group_ids = [
        min_non_null(ids[i] for i in component)
        for component in find_connected_components(len(rows), np.argwhere(adjacency))
    ]
    results = zip(ids, adjacency.sum(axis=1) - 1, group_ids, strict=True)
    return Counter(
        (vec_id, n_links, group_id, vec_id == group_id)
        for vec_id, n_links, group_id in results
    )


def test_dense_clusters_chains_duplicates_and_edge_cases_match_brute_force(
    shuffling_spark,
):
    rng = np.random.default_rng(23)
    center, vectors = rng.normal(size=16), list(rng.normal(size=(100, 16)))
    for _ in range(12):
        vectors.append(make_vector_with_similarity(rng, vectors[-1], 0.985))
    vectors += [
        make_vector_with_similarity(rng, center, rng.uniform(0.97, 1))
        * rng.choice([1e-20, 1, 1e20])
        for _ in range(150)
    ]
    rows = [
        (n, vector.tolist(), int(n > 120 and n % 4 == 0))
        for n, vector in enumerate(vectors + [center] * 60)
    ]
    rows += [rows[0], (None, rows[1][1], 0), (2, rng.normal(size=16).tolist(), 0)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *(
            [*center[:15], invalid_value]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    edge_cases = (
        [(vector, 0) for vector in invalid_vectors * 2]
        + [(center.tolist(), None)] * 2
        + [([*center, 0.0], 0)]
    )
    edge_cases = [(1000 + n, *row) for n, row in enumerate(edge_cases)]

    high_recall_settings = LshSettings(recall=1 - 1e-9, bits=6, strip=25)
    result_df = group_similar_vectors(
        embeddings(shuffling_spark, rows + edge_cases), high_recall_settings
    )
    assert collect_multiset(result_df) == find_duplicates_brute_force(rows) + Counter(
        (vec_id, 0, vec_id, True) for vec_id, _, _ in edge_cases
    )


def test_default_lsh_settings_find_pairs_at_threshold_and_none_below(spark):
    rng = np.random.default_rng(24)
    vectors = []
    for n, vector in enumerate(rng.normal(size=(1500, 64))):
        vectors += [
            vector,
            make_vector_with_similarity(rng, vector, 0.9801 if n < 1000 else 0.9799),
        ]
    rows = [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)]
    matched_ids = [
        row.vec_id
        for row in group_similar_vectors(embeddings(spark, rows))
        .where("n_links = 1")
        .collect()
    ]
    assert max(matched_ids) < 2000 and len(matched_ids) >= 0.97 * 2000


def test_empty_input_has_no_groups(spark):
    assert group_similar_vectors(embeddings(spark, [])).collect() == []
