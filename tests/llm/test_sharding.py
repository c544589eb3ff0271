import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcast.llm.jobs import shard_documents
from starcast.llm.sharding import assign_shards, write_shards
from tests.llm.support import collect_multiset, make_documents_df, make_edge_case_rows
from tests.support import get_physical_plan


def make_skewed_corpus(spark, n_partitions):
    """Build a corpus with one hot source, a few medium-sized sources, a null source and many single-row sources."""
    source_expr = "CASE WHEN id < 1000 THEN 'hot' WHEN id < 2200 THEN string(id % 4) WHEN id >= 2503 THEN string(id) END"
    return spark.range(0, 3001, 1, n_partitions).selectExpr(
        "id AS doc_id", "'the same' AS text", f"{source_expr} AS source"
    )


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_order_matches_global_sort_by_fractional_rank(shuffling_spark):
    docs_df = make_skewed_corpus(shuffling_spark, 5)
    rank_expr = "row_number() OVER (PARTITION BY source ORDER BY shiftrightunsigned(xxhash64(4, doc_id, text), 11)) - 1"
    offset_expr = (
        "shiftrightunsigned(xxhash64(4, coalesce('=' || source, '')), 11) / pow(2, 53)"
    )
    ranked_df = docs_df.withColumn(
        "fraction",
        F.expr(f"({rank_expr} + {offset_expr}) / count(*) OVER (PARTITION BY source)"),
    )
    rows = assign_shards(docs_df, 7, seed=4).orderBy("shard", "slot").collect()
    assert [row.doc_id for row in rows] == [
        row.doc_id for row in ranked_df.orderBy("fraction").collect()
    ]
    assert_balanced_and_contiguous(rows, 7)

    source_shard_counts = Counter((row.source, row.shard) for row in rows)
    for source, n in Counter(row.source for row in rows).items():
        assert all(
            abs(source_shard_counts[source, shard] - n / 7) <= 1 + 0.05 * n / 7
            for shard in range(7)
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark, shuffling_spark):
    baseline = collect_multiset(assign_shards(make_skewed_corpus(spark, 1), 7))
    assert baseline == collect_multiset(
        assign_shards(make_skewed_corpus(shuffling_spark, 6), 7)
    )
    assert baseline != collect_multiset(
        assign_shards(make_skewed_corpus(spark, 1), 7, seed=1)
    )


def test_plan_shuffles_full_rows_once_and_has_no_python_udfs(shuffling_spark):
    plan = get_physical_plan(assign_shards(make_skewed_corpus(shuffling_spark, 2), 7))
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", plan)) == 1
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    ("rows", "n_shards"),
    [(make_edge_case_rows(), 3), (make_edge_case_rows(), 40), ([], 3)],
)
def test_write_shards_preserves_edge_case_rows_and_columns(
    spark, tmp_path, rows, n_shards
):
    docs_df = make_documents_df(spark, rows)
    sharded_df = assign_shards(docs_df, n_shards)
    written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    columns = [name for name in docs_df.columns if name not in ("shard", "attributes")]
    assert collect_multiset(written_df, *columns) == collect_multiset(docs_df, *columns)
    assert_balanced_and_contiguous(written_df.collect(), n_shards)


def test_skewed_source_is_partitioned_by_hash_range_before_explode(shuffling_spark):
    docs_df = shuffling_spark.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "id < 900 AS source"
    )
    plan = assign_shards(docs_df, 7)._jdf.queryExecution().executedPlan().toString()
    upstream_exchanges = re.findall(
        r"Generate explode\(sequence.*?Exchange (.*?)\n", plan, re.DOTALL
    )
    assert upstream_exchanges and all(
        re.match(r"hashpartitioning\(stratum#\d+, hash_range", exchange)
        for exchange in upstream_exchanges
    )


def test_sharding_handles_null_text_and_special_characters_in_column_names(
    spark, tmp_path
):
    docs_df = spark.sql(
        "SELECT 1L AS doc_id, string(NULL) AS text, 'a' AS source, 2 AS `back``tick.ed`"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(
        shard_documents(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    ) == {(1, 16, 0): 1}
