"""Job entry points that run the corpus operators on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import (
    backoff,
    conversations,
    decontamination,
    embedding_duplicates,
    near_duplicates,
    pii,
    quality,
    spelling,
    toxicity,
)
from starcast.llm.corpus import read_corpus_table, text_bytes
from starcast.llm.licenses import (
    MAX_BACKGROUND_BYTES,
    MIN_SIMILARITY,
    fit_on_corpus,
    scan_licenses,
)
from starcast.llm.piece_model import PieceModel
from starcast.llm.pieces import encode_documents, load_piece_model
from starcast.llm.pii_patterns import RULE_KINDS
from starcast.llm.repeats import MIN_REPEAT_BYTES, bytes_outside_spans, find_repeats
from starcast.llm.sharding import assign_shards, write_shards
from starcast.sources.tables import publish
from starcast.sources.workspace import resolve_output_folder

N_SHARDS = 40
# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16
# One in N documents is held out from training to evaluate the toxicity classifier.
HELD_OUT_EVERY = 5
DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
    seed: int = 0,
) -> DataFrame:
    """Write the documents as shards with equal row counts, stratified by source.

    Returns the manifest, read back from the written files: each document's size, checksum, shard and slot.
    The balancing strategy (``law``) is ``rows``, which does not guarantee placement after adding a shard, so
    ``grown_shard`` is null. Null text has the same size and checksum (0) as empty text.
    """
    sharded_df = assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards, seed=seed
    )
    return write_shards(
        sharded_df, f"{resolve_output_folder(spark, out_dir, 'shard_documents')}/shards"
    ).select(
        "doc_id",
        (text_bytes() + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def rank_quality(
    spark: SparkSession,
    data_dir: str,
    keep_quantile: float = quality.KEEP_QUANTILE,
    max_trusted_bytes: int | None = None,
) -> DataFrame:
    """Rank documents by perplexity under a model trained on other, highly rated text, keeping the best per language."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs_df, labels_df, max_trusted_bytes, keep=False)
    return quality.rank_by_perplexity(docs_df, model, keep_quantile)


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    settings: toxicity.ToxicitySettings = toxicity.DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every document for toxicity using a classifier trained without the held-out set."""
    score = train_toxicity_classifier(spark, data_dir, settings).score().alias("score")
    scored_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece token ids, with parity and round-trip checks."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = encode_documents(docs_df, resolve_piece_model(spark, model_path))
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def find_licenses(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = MIN_SIMILARITY,
    max_background_bytes: int = MAX_BACKGROUND_BYTES,
) -> DataFrame:
    """Detect the license families referenced in each document, along with the matching paragraphs."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    model = fit_on_corpus(docs_df, max_background_bytes)
    return scan_licenses(docs_df, model, min_similarity).select(
        "doc_id", "licenses", "findings"
    )


def score_wording(
    spark: SparkSession,
    data_dir: str,
    order: int = backoff.ORDER,
    as_rows: bool = False,
) -> DataFrame:
    """Score each document with a leave-one-out Stupid Backoff language model."""
    return backoff.backoff_scores(
        read_corpus_table(spark, data_dir, "documents"), order=order, as_rows=as_rows
    )


def cut_repeats(
    spark: SparkSession, data_dir: str, min_repeat_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove long duplicate substrings and report per-document removal counts and a hash of the remaining bytes."""
    return find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_repeat_bytes
    ).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def flag_contamination(
    spark: SparkSession,
    data_dir: str,
    settings: decontamination.LeakSettings = decontamination.DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag documents that contain benchmark test items and list the leaked items."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    leaks_df = decontamination.find_leaks(
        docs_df, load_benchmark_items(spark, folder=data_dir), settings
    )
    return leaks_df.select("doc_id", "contaminated", "leaks")


def group_documents(
    spark: SparkSession,
    data_dir: str,
    percent: int = near_duplicates.MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Group exact and near-duplicate documents."""
    groups_df = near_duplicates.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), percent
    )
    return groups_df.select("doc_id", "n_shingles", "component_id")


def group_embeddings(
    spark: SparkSession,
    data_dir: str,
    settings: embedding_duplicates.LshSettings = embedding_duplicates.DEFAULT_SETTINGS,
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return embedding_duplicates.group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), settings
    )


def report_personal_data(
    spark: SparkSession, data_dir: str, max_examples: int = pii.MAX_EXAMPLES
) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs_df = read_corpus_table(spark, data_dir, "documents")
    pii_df = pii.find_personal_data(
        docs_df, pii.fit_span_classifier(docs_df, max_examples=max_examples)
    )
    counts = [
        F.expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in RULE_KINDS
    ]
    digest = F.sha2(format_spans(F.filter("spans", lambda span: span.by_rule)), 256)
    return pii_df.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def redact_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_examples: int = pii.MAX_EXAMPLES,
) -> DataFrame:
    """Write and return the ``documents`` table with PII replaced by placeholder tags.

    ``n_chars`` is recomputed, and ``n_redacted`` is the number of redacted spans. No other span data is written.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    redacted_df = pii.redact(
        pii.find_personal_data(
            docs_df, pii.fit_span_classifier(docs_df, max_examples=max_examples)
        )
    )
    output_df = redacted_df.withColumns(
        {"n_chars": F.length("text").cast("bigint"), "n_redacted": F.size("spans")}
    )
    return publish(
        output_df.drop("spans"),
        f"{resolve_output_folder(spark, out_dir, 'redact_documents')}/documents",
    )


def mend_conversations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    costs: conversations.EditCosts = conversations.DEFAULT_COSTS,
) -> DataFrame:
    """Write the minimum-cost ``edits`` that make roles alternate, and the repaired ``conversations``.

    Returns a report with one row per conversation, including those left empty by the repair.
    """
    output_dir = resolve_output_folder(spark, out_dir, "mend_conversations")
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    edits_df = publish(
        conversations.repair_conversations(turns_df, costs), f"{output_dir}/edits"
    )
    publish(conversations.apply_edit_script(edits_df), f"{output_dir}/conversations")
    return conversations.summarize_repairs(
        edits_df.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    )


def group_word_spellings(
    spark: SparkSession,
    data_dir: str,
    min_letters: int = spelling.MIN_WORD_LETTERS,
    min_count: int = spelling.MIN_WORD_COUNT,
    min_ratio: float = spelling.MIN_FREQUENCY_RATIO,
) -> DataFrame:
    """Count words across all documents and map each likely misspelling to a much more frequent spelling."""
    words_df = spelling.extract_words(
        read_corpus_table(spark, data_dir, "documents"), min_letters
    )
    return spelling.group_spellings(
        spelling.count_words(words_df, min_letters, min_count), min_ratio
    )


def train_toxicity_classifier(
    spark: SparkSession,
    folder: str,
    settings: toxicity.ToxicitySettings = toxicity.DEFAULT_SETTINGS,
) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labeled documents in ``folder``, excluding the held-out set."""
    train_labels_df = read_corpus_table(spark, folder, "labels").where(~_is_held_out())
    return toxicity.fit_toxicity(
        read_corpus_table(spark, folder, "documents"), train_labels_df, settings
    )


def load_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Load the benchmark test items from ``folder``, split into questions and answers."""
    return decontamination.split_question_answer(
        read_corpus_table(spark, folder, "benchmark")
    )


def resolve_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """The SentencePiece model at ``path``, or the default one in the local folder named by TOKENIZER_DIR."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_PIECE_MODEL}"
        )
    default_uri = (
        None
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL).absolute().as_uri()
    )
    return load_piece_model(spark, path or default_uri)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_EVERY == 0
