"""Corpus pipeline: remove toxic, duplicate and contaminated text, then tokenize the remaining documents.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and
the benchmark. Every stage except the last preserves its input columns. If the session has no Arrow batch
size limit configured, the stages set a small one, and :func:`run` restores the original setting afterwards.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import jobs, toxicity
from starcast.llm.corpus import read_corpus_table
from starcast.llm.decontamination import find_leaks
from starcast.llm.near_duplicates import drop_near_duplicates
from starcast.llm.piece_model import PieceModel
from starcast.llm.pieces import encode_documents
from starcast.llm.repeats import remove_repeats
from starcast.session import configured, short_lived_shuffles
from starcast.sources.tables import publish, drop_scratch_tables, store
from starcast.sources.workspace import resolve_output_folder

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = "3750000"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    _limit_arrow_batch_size(spark)
    return docs.where(
        jobs.train_toxicity_classifier(spark, sf_dir).score() < toxicity.THRESHOLD
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near-duplicates.

    Texts without words are always kept. All other duplicate rows are reduced to one.
    """
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings from every text that contains them and recompute its ``n_chars``.

    A document is dropped if only whitespace remains. Documents with nothing to remove pass through unchanged,
    even if their text is null or empty. Every substring of a duplicate row counts as a duplicate.
    """
    _limit_arrow_batch_size(spark)
    deduped_df = remove_repeats(_select_inputs_with_row_struct(docs))
    is_unchanged = F.size("spans") == 0
    overrides = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        ),
    }
    columns = [
        overrides.get(name, F.col("row")[name]).alias(name) for name in docs.columns
    ]
    return deduped_df.where(is_unchanged | F.col("text").rlike(r"\S")).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a test item from the benchmark in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    _limit_arrow_batch_size(spark)
    flagged_df = find_leaks(
        _select_inputs_with_row_struct(docs), jobs.load_benchmark_items(spark, sf_dir)
    )
    return flagged_df.where("NOT contaminated").select("row.*")


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: PieceModel | None = None
) -> DataFrame:
    """Add SentencePiece token ids and their validation columns to each document.

    Empty text yields no ids and null text yields null. All rows are kept, including duplicates.
    """
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, model or jobs.resolve_piece_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write the result to ``out_dir`` and return it.

    Each stage's output is materialized to shared storage, so losing an executor only recomputes part of the
    current stage. That output is deleted once the next stage completes. The tokenizer at ``model_path``, or the
    default one, is loaded first to fail fast if it is missing.
    """
    model = jobs.resolve_piece_model(spark, model_path)
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_tables = []
    *filter_stages, (_, encode_stage) = STAGES
    with short_lived_shuffles(spark), configured(
        spark,
        {
            _ARROW_BATCH_BYTES_KEY: spark.conf.get(
                _ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES
            )
        },
    ):
        for _, stage in filter_stages:
            stage_output = store(stage(spark, docs, sf_dir))
            drop_scratch_tables(*scratch_tables)
            docs, scratch_tables = stage_output.df, [stage_output]
        corpus = publish(
            encode_stage(spark, docs, sf_dir, model),
            f"{resolve_output_folder(spark, out_dir, 'corpus_pipeline')}/corpus",
        )
    drop_scratch_tables(*scratch_tables)
    return corpus


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset: the JVM and Python each hold several copies in buffers they never release."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _MAX_ARROW_BATCH_BYTES)


def _select_inputs_with_row_struct(docs: DataFrame) -> DataFrame:
    """Select an operator's inputs plus a ``row`` struct that protects the original columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
