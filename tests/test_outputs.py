"""Tests for job outputs and rerun behavior."""

import pytest

from starcast import cli
from starcast.plans import prepare
from starcast.plans.shared_sql import DEV_CTE
from starcast.sources import files
from starcast.sources.inputs import read_table
from tests.support import (
    query_cte,
    to_pandas,
)


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def inject_failure_before_marker(monkeypatch, path_fragment):
    """Fail the run just before it creates a marker whose path contains ``path_fragment``."""
    original_create_marker = files.create_marker

    def create_marker_or_fail(spark, path):
        if path_fragment in path:
            raise InterruptedError
        original_create_marker(spark, path)

    monkeypatch.setattr(files, "create_marker", create_marker_or_fail)


def test_dense_core_keeps_all_ratings_between_core_users_and_items(
    spark, awkward_dir, tmp_path, written
):
    core = to_pandas(
        prepare.dense_core_ratings(spark, awkward_dir, str(tmp_path), min_pairs=5)
    )
    user_ids, item_ids = (
        core.entity_id[core.kind == kind] for kind in ("user", "item")
    )
    ratings = query_cte(DEV_CTE, "dev", awkward_dir)
    expected_ids = ratings.row_id[
        ratings.user_id.isin(user_ids) & ratings.item_id.isin(item_ids)
    ]
    assert sorted(to_pandas(written("ratings")).row_id) == sorted(expected_ids) != []


def test_job_parameters_are_command_line_options(spark, small_dir, tmp_path, written):
    cli.main(
        [
            "user_mean_histogram",
            small_dir,
            "--bins",
            "4",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert written("result").count() == 4
