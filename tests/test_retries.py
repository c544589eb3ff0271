"""Verify that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starcast.models.bias import fit_bias
from starcast.operators.ordering import number_rows
from starcast.operators.split import stratified_split
from starcast.sources.incremental import IncrementalTable
from starcast.sources.inputs import read_valid_ratings
from starcast.sources.tables import store
from tests.support import assert_same_rows


@pytest.fixture
def steady(spark, awkward_dir):
    return read_valid_ratings(spark, awkward_dir)


@pytest.fixture
def flaky(steady):
    """Return the same rows as ``steady``, with each task's first attempt failing after partial output."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("a made-up loss of the executor")
            yield batch

    return steady.mapInArrow(fail_first_attempt, steady.schema)


def test_metrics_do_not_double_count_retried_tasks(steady, flaky):
    table = store(flaky, total=F.sum("row_id"))
    assert (table.n_rows, table.metrics["total"]) == steady.agg(
        F.count("*"), F.sum("row_id")
    ).first()


def test_retried_batch_is_written_exactly_once(spark, steady, flaky, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), steady.schema.toDDL())
    table.merge("only", flaky)
    assert_same_rows(table.read().toArrow(), steady.toArrow())


@pytest.mark.parametrize(
    "compute",
    [
        pytest.param(lambda df: stratified_split(df).with_sides(), id="split"),
        pytest.param(lambda df: fit_bias(df).effects["genres"].df, id="fit"),
        pytest.param(lambda df: number_rows(df, ["row_id"], "at").df, id="numbering"),
    ],
)
def test_task_retries_do_not_change_results(steady, flaky, compute):
    assert_same_rows(compute(flaky).toArrow(), compute(steady).toArrow())
