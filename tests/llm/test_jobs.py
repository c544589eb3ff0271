"""End-to-end tests of the LLM jobs on the sample tables."""

import hashlib
import re
import zlib
from statistics import fmean

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from starcast.llm import jobs, jobs_sql
from tests.llm.support import collect_multiset
from tests.llm.test_embedding_duplicates import find_duplicates_brute_force
from tests.llm.test_pii import find_reference_spans
from tests.llm.test_repeats import find_repeats_brute_force
from tests.llm.test_sharding import assert_balanced_and_contiguous


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table.column(0).to_pylist(), table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(medium_dir):
    return read_column_by_id(medium_dir, "documents", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.score_wording, jobs_sql.BACKOFF_SCORES),
        (jobs.group_documents, jobs_sql.DOCUMENT_GROUPS),
    ],
    ids=["score_wording", "group_documents"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        result_df = job(spark, medium_dir)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == [
            pytest.approx(row) for row in sorted(expected.fetchall())
        ]


def test_manifest_matches_written_shards(spark, medium_dir, texts, tmp_path):
    rows = jobs.shard_documents(spark, medium_dir, str(tmp_path)).collect()
    assert_balanced_and_contiguous(rows, 40)
    assert len(list(tmp_path.glob("shards/shard=*"))) == 40
    expected = {
        doc_id: (len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected


def test_rank_quality_rejects_low_quality_documents(spark, medium_dir):
    quality_labels = read_column_by_id(medium_dir, "labels", "quality")
    # A low byte limit excludes most high-quality documents from the training set.
    rows = jobs.rank_quality(spark, medium_dir, max_trusted_bytes=300_000).collect()
    low_quality_keep_rate, high_quality_keep_rate = (
        fmean(row.kept for row in rows if quality_labels.get(row.doc_id) == label)
        for label in (0, 1)
    )
    assert high_quality_keep_rate > 0.97 and low_quality_keep_rate < 0.5


def test_predicts_held_out_toxicity_labels(spark, medium_dir):
    toxicity_labels = read_column_by_id(medium_dir, "labels", "toxic")
    rows = jobs.score_toxicity(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            fmean(
                row.predicted == label
                for row in rows
                if row.held_out and toxicity_labels.get(row.doc_id) == label
            )
            > 0.85
        )


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    flip_label_expr = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    labels.selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{small_dir}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_multiset(
        jobs.score_toxicity(spark, str(tmp_path))
    ) == collect_multiset(jobs.score_toxicity(spark, small_dir))


def test_document_encoding_matches_sentencepiece(spark, medium_dir, texts, bpe_model):
    reference_tokenizer = SentencePieceProcessor(model_proto=bpe_model.serialized)
    rows = jobs.encode_pieces(spark, medium_dir).toArrow().to_pylist()
    assert [row["token_ids"] for row in rows] == reference_tokenizer.encode(
        [texts[row["doc_id"]] for row in rows]
    )
    assert len(rows) == len(texts) and all(
        row["parity"] and row["round_trip"] for row in rows
    )


def test_detected_licenses_match_substring_search(spark, medium_dir, texts):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        doc_id: [name for name in phrases if phrases[name] in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.licenses
        for row in jobs.find_licenses(spark, medium_dir).collect()
    } == expected


def test_substring_deduplication_matches_brute_force(spark, medium_dir, texts):
    expected = {
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        ): 1
        for (doc_id, text), (spans, remaining) in zip(
            texts.items(), find_repeats_brute_force(texts.values(), 200), strict=True
        )
    }
    assert collect_multiset(jobs.cut_repeats(spark, medium_dir)) == expected


def test_flags_only_documents_containing_benchmark_items(spark, medium_dir, texts):
    def normalize(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(text)
        for text in read_column_by_id(medium_dir, "benchmark", "text").values()
    ]
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalize(text).__contains__, items))
    }
    flagged_df = jobs.flag_contamination(spark, medium_dir).where("contaminated")
    assert expected and {row.doc_id for row in flagged_df.collect()} == expected


def test_embedding_groups_match_brute_force(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/embeddings.parquet")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert collect_multiset(
        jobs.group_embeddings(spark, medium_dir)
    ) == find_duplicates_brute_force(rows)


def test_pii_report_includes_all_reference_spans(spark, medium_dir, texts):
    rows = jobs.report_personal_data(spark, medium_dir).collect()
    extra_kinds = []
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        reference_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in reference_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(
            ",".join(reference_spans).encode()
        ).hexdigest() and spans.startswith(",".join(reference_spans))
        extra_kinds += [
            span.split(":")[0]
            for span in spans.split(",")[len(reference_spans) :]
            if span
        ]
    assert extra_kinds.count("secret") > 0.9 * len(extra_kinds)


def test_redacted_documents_are_written_without_pii(spark, medium_dir, texts, tmp_path):
    jobs.redact_documents(spark, medium_dir, str(tmp_path))
    rows = pq.read_table(tmp_path / "documents").to_pylist()
    assert (
        len(rows) == len(texts)
        and any(row["n_redacted"] for row in rows)
        and "spans" not in rows[0]
    )
    for row in rows:
        assert not find_reference_spans(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        assert (row["text"] != texts[row["doc_id"]]) == (row["n_redacted"] > 0)


def test_repaired_conversation_output_matches_report(spark, tmp_path):
    # Synthetic conversations.
    turns = [
        (1, 0, "user", "Hello?"),
        (1, 0, "user", "Hello?"),
        (1, 3, "assistant", "Yes."),
        (2, None, "assistant", "Alone."),
        (3, 0, "user", None),
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    report = sorted(
        jobs.mend_conversations(spark, str(tmp_path), f"{tmp_path}/out").collect()
    )
    assert [(row.conv_id, row.audit, row.cost, row.gaps) for row in report] == [
        (1, "KDK", 4, 2),
        (2, "IK", 3, 0),
        (3, "D", 4, 0),
    ]
    assert (
        report[1].repaired_sha256
        == hashlib.sha256(b"user:\nassistant:Alone.").hexdigest()
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out/conversations").collect()) == [
        (1, 0, "user", "Hello?"),
        (1, 1, "assistant", "Yes."),
        (2, 0, "user", ""),
        (2, 1, "assistant", "Alone."),
    ]


def test_misspellings_resolve_to_canonical_spelling(spark, tmp_path):
    # Synthetic misspellings.
    docs = [
        (1, "Garden, " * 8 + "tree"),
        (2, "gardn " * 4 + "gardnx gardnx lonely"),
        (3, None),
    ]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        jobs.group_word_spellings(spark, str(tmp_path), min_count=2).collect()
    ) == [
        ("garden", None, "garden", 8, 1, None),
        ("gardn", "garden", "garden", 4, 2, 8),
        ("gardnx", "gardn", "garden", 2, 1, 4),
    ]
