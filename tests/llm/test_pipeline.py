import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, make_edge_case_rows, apply_random_edits


@pytest.fixture(scope="module")
def vocabulary(spark, medium_dir):
    """Return the words found mostly in non-toxic sample documents and those found only in toxic ones."""
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    words_df = docs_df.join(labels_df, "doc_id").selectExpr(
        "toxic", "explode(array_distinct(split(text, ' '))) AS word"
    )
    word_counts_df = (
        words_df.where("word RLIKE '^[a-z]+$'")
        .groupBy("word")
        .agg({"toxic": "sum", "*": "count"})
    )
    non_toxic_rows = word_counts_df.where("`count(1)` > 2 * `sum(toxic)` + 2").collect()
    toxic_rows = word_counts_df.where(
        "`count(1)` = `sum(toxic)` AND `count(1)` > 6"
    ).collect()
    return sorted(row.word for row in non_toxic_rows), sorted(
        row.word for row in toxic_rows
    )


def test_pipeline_removes_injected_defects_and_keeps_clean_documents(
    spark, medium_dir, vocabulary, tmp_path
):
    rng, (non_toxic_words, toxic_words) = random.Random(25), vocabulary

    def make_clean_text(n_words):
        return " ".join(rng.choices(non_toxic_words, k=n_words))

    # These documents are synthetic.
    original = make_clean_text(300)
    passage = make_clean_text(70)
    prefix = make_clean_text(200)
    suffix = make_clean_text(200)
    benchmark_text = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    clean_rows = [
        (5000, make_clean_text(20_000)),
        (5001, None),
        (5002, ""),
        (None, make_clean_text(80)),
        (5003, original),
    ]
    defective_rows = [
        (5003, original),
        (5004, apply_random_edits(rng, original, 2)),
        (5005, f"{make_clean_text(100)} {' '.join(rng.choices(toxic_words, k=10))}"),
        (5006, f"{prefix}<{passage}"),
        (5007, f"{passage}>{suffix}"),
        (5008, passage),
        (5009, f"{make_clean_text(150)} {benchmark_text} {make_clean_text(150)}"),
    ]
    injected_df = make_documents_df(spark, clean_rows + defective_rows)
    samples_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    injected_df.unionByName(samples_df, allowMissingColumns=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{medium_dir}/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    original_conf = spark.conf.getAll
    corpus_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert spark.conf.getAll == original_conf
    assert corpus_df.dtypes[: len(injected_df.columns)] == injected_df.dtypes
    assert corpus_df.count() > 0.7 * samples_df.count()
    rows = corpus_df.where(
        "spans = 'mine' AND leaks = 'mine' AND row = 'mine'"
    ).collect()
    expected = [*clean_rows, (5006, f"{prefix}<"), (5007, f">{suffix}")]
    assert sorted(((row.doc_id, row.text) for row in rows), key=str) == sorted(
        expected, key=str
    )
    assert all(
        row.n_chars == len(row.text) and row.round_trip
        for row in rows
        if row.text is not None
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, docs_df, small_dir)
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert name == "sentencepiece" or result_df.columns == docs_df.columns
    assert {9001, 9002, 9003} <= {row.doc_id for row in result_df.collect()}
    assert stage(spark, make_documents_df(spark, []), small_dir).collect() == []


def test_pipeline_fails_fast_when_tokenizer_is_missing(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        corpus_pipeline.run(spark, "nowhere")
