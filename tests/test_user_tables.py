"""Tests for the published train/test tables: catalog access, shuffle-free user joins and safe replacement."""

import re

import pytest

from starcast.operators import skew
from starcast.plans.prepare import PreparationConfig
from starcast.plans.shared_sql import SPLIT_CTE
from starcast.plans.user_tables import (
    BUCKETED_JOIN_CONFIG,
    audit_users,
    publish_user_tables,
)
from starcast.plans.user_tables_sql import USER_AUDIT
from starcast.session import clone_session
from starcast.sources.catalog import publish_bucketed
from tests.support import assert_same_rows, get_physical_plan, run_sql

COLUMNS = "row_id, user_id, item_id, rating, ts, genres, stratum"


@pytest.fixture(scope="module")
def audit(shuffling_spark, awkward_dir):
    """Publish the tables, treating the user with a third of the rows as a hot key, and return the audit."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "ROWS_PER_PIECE", 200)
        return publish_user_tables(
            shuffling_spark, awkward_dir, prefix="skewed", buckets=4
        )


def test_published_tables_match_split_and_flag_hot_key(spark, awkward_dir, audit):
    assert_same_rows(audit.toArrow(), run_sql(USER_AUDIT, awkward_dir))
    for split_name in ("train", "test"):
        expected = run_sql(
            f"WITH {SPLIT_CTE} SELECT {COLUMNS} FROM {split_name}", awkward_dir
        )
        assert_same_rows(
            spark.sql(f"SELECT {COLUMNS} FROM skewed_{split_name}").toArrow(), expected
        )
        assert spark.sql(
            f"SELECT * FROM skewed_{split_name} WHERE is_hot_key != (user_id = 7)"
        ).isEmpty()


def test_bucketing_by_user_avoids_join_shuffle_and_enables_pruning(
    shuffling_spark, audit
):
    join_query = "SELECT user_id, max(a.ts - b.ts) FROM skewed_train a JOIN skewed_test b USING (user_id) GROUP BY 1"
    plan = get_physical_plan(shuffling_spark.sql(join_query))
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    single_user_df = shuffling_spark.sql(
        "SELECT user_id, count(*) FROM skewed_train WHERE user_id = 100 GROUP BY 1"
    )
    assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(single_user_df)


def test_audit_shuffles_only_hot_keys(shuffling_spark, audit):
    session = clone_session(shuffling_spark, BUCKETED_JOIN_CONFIG)
    plan_tree = get_physical_plan(
        audit_users(session.table("skewed_train"), session.table("skewed_test"))
    ).split("\n\n")[0]
    regular_key_plan, hot_key_plan = re.split(r"\n   \+- ", plan_tree)
    assert (
        "Scan parquet" in regular_key_plan
        and "Exchange" not in regular_key_plan
        and "Exchange" in hot_key_plan
    )


def test_rerun_replaces_both_tables_without_deleting_files(
    spark, awkward_dir, tmp_path
):
    spark.sql("CREATE DATABASE published")

    def publish_and_count_rows(test_percent):
        config = PreparationConfig(test_percent=test_percent)
        audit_df = publish_user_tables(
            spark, awkward_dir, str(tmp_path), "published.split", 2, config
        )
        counts = [
            spark.table(f"published.split_{split_name}").count()
            for split_name in ("train", "test")
        ]
        assert list(audit_df.groupBy().sum("n_train", "n_test").first()) == counts
        return counts

    counts_before = publish_and_count_rows(20)
    files_before = set(tmp_path.glob("tables/**/*.parquet"))
    counts_after = publish_and_count_rows(50)
    assert counts_after[0] < counts_before[0] and counts_after[1] > counts_before[1]
    assert files_before < set(tmp_path.glob("tables/**/*.parquet"))
    assert [table.name for table in spark.catalog.listTables("published")] == [
        "split_test",
        "split_train",
    ]


def test_publish_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="managed table"):
        publish_bucketed(spark.range(5), "precious", str(tmp_path), "id", 2, None)
    assert spark.table("precious").count() == 3
