"""Tests for label filtering, stratified splitting and k-core pruning."""

import hashlib
import math
import random

import numpy as np
import pytest

from starcast.operators import split as split_module
from starcast.operators.selection import find_k_core, label_statistics
from starcast.operators.split import Split, stratified_samples, stratified_split
from starcast.plans.prepare import PreparedRatings
from tests.support import get_physical_plan, make_ratings_df


def make_df_from_rating_values(spark, ratings):
    return make_ratings_df(
        spark,
        [(i % 40, i % 17, rating, 0, "Drama") for i, rating in enumerate(ratings)],
    )


def ids(df):
    return sorted(row.row_id for row in df.collect())


def sample_by_sorting(ratings, percent):
    boundaries = {
        quartile
        for quartile in np.quantile(ratings, [0.25, 0.5, 0.75])
        if quartile > min(ratings)
    }
    strata = {}
    for row_id, rating in enumerate(ratings):
        strata.setdefault(sum(boundary < rating for boundary in boundaries), []).append(
            row_id
        )
    sampled_ids = []
    for row_ids in strata.values():
        row_ids.sort(
            key=lambda row_id: hashlib.md5(f"123:{row_id}".encode()).hexdigest()
        )
        sampled_ids += row_ids[: math.ceil(len(row_ids) * percent / 100)]
    return sorted(sampled_ids)


@pytest.fixture(scope="module")
def ratings():
    rng = random.Random(1)
    return [rng.choice([0.5, 4.0, rng.uniform(0.5, 5)]) for _ in range(3000)]


def test_label_must_exceed_threshold_to_be_frequent(spark):
    df = make_ratings_df(spark, [(1, 1, 3.0, 0, label) for label in "aaabbbbccc"])
    for thresholds in (
        {"min_rows": 3, "min_percent": 100},
        {"min_rows": 99, "min_percent": 30},
    ):
        frequent_df = label_statistics(df, **thresholds).df.where("is_frequent")
        assert [row.genres for row in frequent_df.collect()] == ["b"]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(PreparedRatings(spark, small_dir).dev.select("rating"))
    assert "GreaterThanOrEqual(ts,915148800)" in plan
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "title" not in plan


def test_stratified_samples_match_full_sort_regardless_of_partitioning(spark, ratings):
    samples_df = stratified_samples(
        make_df_from_rating_values(spark, ratings).repartition(5),
        {"few": 1, "most": 99},
    )
    assert ids(samples_df.where("few")) == sample_by_sorting(ratings, 1)
    assert ids(samples_df.where("most")) == sample_by_sorting(ratings, 99)


def test_search_band_is_widened_when_it_misses_sample_cutoff(
    spark, ratings, monkeypatch
):
    monkeypatch.setattr(split_module, "BAND_DEVIATIONS", 0.05)
    assert ids(
        stratified_split(make_df_from_rating_values(spark, ratings)).sampled
    ) == sample_by_sorting(ratings, 20)


def test_hash_prefix_collisions_are_resolved_by_full_digest(spark):
    rows_by_prefix = {}
    for row_id in range(1_000_000):
        digest = hashlib.md5(f"123:{row_id}".encode()).hexdigest()
        bucket = rows_by_prefix.setdefault(digest[:8], [])
        bucket.append((digest, row_id))
        if len(bucket) == 2:
            break
    df = make_df_from_rating_values(spark, [3.0, 3.0]).replace(
        {0: bucket[0][1], 1: bucket[1][1]}, subset="row_id"
    )
    assert ids(stratified_split(df).sampled) == [min(bucket)[1]]


def test_equal_ratings_form_one_stratum(spark):
    split = stratified_split(make_df_from_rating_values(spark, [3.0] * 11))
    assert (split.sampled.count(), split.train.count()) == (3, 8)


def test_save_and_load_preserve_split_assignments(spark, ratings, tmp_path):
    split = stratified_split(make_df_from_rating_values(spark, ratings[:60]))
    assignments_df = split.save(str(tmp_path))
    assert ids(spark.read.parquet(str(tmp_path / "test"))) == ids(
        assignments_df.where("side = 'test'")
    )
    assert assignments_df.where("side = 'dropped'").count() > 0
    loaded = Split.load(spark, str(tmp_path))
    assert (ids(loaded.train), ids(loaded.sampled)) == (
        ids(split.train),
        ids(split.sampled),
    )


def test_k_core_pruning_cascades_through_chain(spark):
    core_edges = [(user, item) for user in (1, 2) for item in (1, 2)] * 2
    chain_edges = [(user, item) for user in range(3, 8) for item in (user - 1, user)]
    users, items = find_k_core(
        make_ratings_df(
            spark, [(*edge, 3.0, 0, "") for edge in core_edges + chain_edges]
        ),
        2,
    )
    assert sorted(users.df.collect()) == sorted(items.df.collect()) == [(1, 2), (2, 2)]
