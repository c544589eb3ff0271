from threading import Event
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starcast.errors import SchemaError
from starcast.operators.reports import constant_rows
from starcast.session import run_concurrently
from starcast.sources import files, tables
from starcast.sources.incremental import IncrementalTable, sum_by_key, max_by_key
from starcast.sources.inputs import read_table
from starcast.sources.model_folder import load_model, save_model
from starcast.sources.rating_lines import FIELDS, parse_rating_lines
from starcast.sources.tables import publish, store
from starcast.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    scratch_scope,
    get_shared_folder,
)
from tests.support import append_input_file, make_arrow_table

COUNTS_SCHEMA = "key string, n bigint"


def stop(*_):
    raise InterruptedError


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    invalid_table = make_arrow_table("ratings", []).drop_columns(["genres", "rating"])
    append_input_file(
        tmp_path,
        "ratings",
        invalid_table.append_column("rating", pa.array([], pa.string())),
    )
    with pytest.raises(
        SchemaError, match="rating should be double but is string; genres .* is missing"
    ):
        read_table(spark, str(tmp_path), "ratings")


def test_rating_lines_round_trip(spark):
    # Synthetic records with string fields that require CSV quoting.
    records = [
        (1, 2, 3.5, -1, 'A, "B"', "Drama|War"),
        (10**17, -4, 5.0, 0, None, ""),
        (1, 2, 1.0, 3, "NA", '"'),
    ]

    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "NA" if value is None else str(value)

    lines_df = constant_rows(
        spark, [(",".join(map(format_field, r)),) for r in records], "line_text string"
    )
    parsed_df = parse_rating_lines(lines_df).where("verdict = 'valid'").select(*FIELDS)
    assert [tuple(row) for row in parsed_df.collect()] == records


def test_store_writes_to_checkpoint_dir_and_reports_size(spark):
    table = store(
        spark.range(100).withColumn("text", F.lit("x" * 1000)), "id", total=F.sum("id")
    )
    assert (table.n_rows, table.metrics, table.df.count()) == (
        100,
        {"total": 4950},
        100,
    )
    assert 100_000 < table.n_bytes < 110_000
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in table.df.inputFiles()
    )


def test_store_recomputes_metrics_if_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", property(lambda _: Event().wait()))
    monkeypatch.setattr(tables, "OBSERVATION_WAIT_SECONDS", 0.1)
    table = store(spark.range(100), "id", total=F.sum("id"))
    assert (table.n_rows, table.n_bytes, table.metrics) == (100, 1600, {"total": 4950})


def test_scratch_scope_removes_only_its_own_tables(spark):
    def table_exists(table):
        return all(files.exists(spark, path) for path in table.df.inputFiles())

    outer_table = store(spark.range(3))
    with scratch_scope(spark):
        (scoped_table,) = run_concurrently(spark, lambda: store(spark.range(3)))
        assert table_exists(scoped_table)
    assert table_exists(outer_table) and not table_exists(scoped_table)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_save_model_is_atomic_when_interrupted(spark, tmp_path, monkeypatch):
    existing_path = str(tmp_path / "earlier")
    new_path = str(tmp_path / "new")
    save_model(existing_path, {"mu": 0.1 + 0.2}, {"part": store(spark.range(3), "id")})
    monkeypatch.setattr(files, "write_json", stop)
    for path in (existing_path, new_path):
        with pytest.raises(InterruptedError):
            save_model(path, {"mu": 1.0}, {"part": store(spark.range(5), "id")})

    settings, loaded = load_model(spark, existing_path)
    assert (settings, loaded["part"].df.count(), loaded["part"].key) == (
        {"mu": 0.1 + 0.2},
        3,
        ("id",),
    )
    with pytest.raises(FileNotFoundError):
        load_model(spark, new_path)


def test_previous_output_is_restored_if_rename_fails(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="_pending"), files.replacing(spark, path):
        pass
    assert spark.read.parquet(path).count() == 3


def test_publish_can_overwrite_its_source_and_keeps_backup(spark, tmp_path):
    original_df = publish(spark.range(5), str(tmp_path / "table"))
    assert publish(original_df.where("id < 2"), str(tmp_path / "table")).count() == 2
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 5


def test_merge_is_idempotent_for_replayed_batches(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key("key"))
    assert table.read().collect() == []
    for batch_id in [0, 1, 1, 2, 3, 0]:
        table.merge(
            f"batch-{batch_id}",
            constant_rows(spark, [("all", 1), (str(batch_id), 1)], COUNTS_SCHEMA),
        )
    assert dict(table.read().collect()) == {"all": 4, "0": 1, "1": 1, "2": 1, "3": 1}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 4


def test_interrupted_merge_preserves_last_committed_version(
    spark, tmp_path, monkeypatch
):
    table = IncrementalTable(spark, str(tmp_path), COUNTS_SCHEMA, max_by_key("key"))
    table.merge("first", constant_rows(spark, [("a", 1), ("b", 5)], COUNTS_SCHEMA))
    updates_df = constant_rows(spark, [("a", 2), ("b", 2)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_marker", stop)
        table.merge("second", updates_df)
    assert dict(table.read().collect()) == {"a": 1, "b": 5}
    table.merge("second", updates_df)
    assert dict(table.read().collect()) == {"a": 2, "b": 5}
