"""Rank documents within each language by their perplexity under a model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import null_safe_key, sample_texts
from starcast.llm.kneser_ney import ORDER, KneserNeyModel, fit_kneser_ney
from starcast.llm.sieve import bloom_join
from starcast.operators.lookup import lookup
from starcast.operators.reports import union_all
from starcast.sources.tables import Table, drop_scratch_tables, store

KEEP_QUANTILE = 0.9
# Log perplexities in the same bin are treated as ties, which bounds the size of each language's histogram.
STEPS_PER_NAT = 1000


@dataclass(frozen=True)
class LazyModel:
    """A model that is refitted on ``texts`` for each call and stored on disk only while scoring."""

    texts: DataFrame
    order: int

    def perplexities(self, docs: DataFrame, *passthrough_cols: Column | str) -> Table:
        """See :meth:`KneserNeyModel.perplexities`."""
        model = fit_kneser_ney(self.texts, self.order)
        try:
            return model.perplexities(docs, *passthrough_cols)
        finally:
            drop_scratch_tables(*model.parts)


@dataclass(frozen=True)
class CrossFittedModel:
    """Two models, each fitted on one fold of the trusted text and used to score the other fold's documents.

    A model memorises its training text. To prevent leakage, every document, trusted or not, is assigned to a fold
    by a hash of its text, so it is never scored by a model trained on it or on an exact duplicate.
    """

    by_half: tuple[KneserNeyModel, KneserNeyModel] | tuple[LazyModel, LazyModel]

    def perplexities(self, docs: DataFrame, *passthrough_cols: Column | str) -> Table:
        """See :meth:`KneserNeyModel.perplexities`."""
        fold_tables = [
            model.perplexities(docs.where(_fold_id() != fold), *passthrough_cols)
            for fold, model in enumerate(self.by_half)
        ]
        n_rows = sum(table.n_rows for table in fold_tables)
        n_bytes = sum(table.n_bytes for table in fold_tables)
        return Table(union_all(table.df for table in fold_tables), (), n_rows, n_bytes)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_bytes: int | None = None,
    order: int = ORDER,
    keep: bool = True,
) -> CrossFittedModel:
    """Fit Kneser-Ney models on every document whose ``quality`` labels are all 1.

    For a quick trial, set ``max_bytes`` to train on a sample of at most that size instead. When scoring only
    one table, set ``keep=False`` to fit the models lazily, one at a time, which halves disk usage.
    """
    trusted_df = (
        labels.groupBy("doc_id").agg(F.min("quality").alias("label")).where("label = 1")
    )
    if max_bytes is None:
        trusted_ids = trusted_df.select(
            F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id")
        )
        train_df = bloom_join(docs, store(trusted_ids, "doc_id"), "semi")
    else:
        train_df = sample_texts(docs, trusted_df, max_bytes)
    build_model = fit_kneser_ney if keep else LazyModel
    return CrossFittedModel(
        tuple(
            build_model(train_df.where(_fold_id() == fold), order) for fold in range(2)
        )
    )


def rank_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel | CrossFittedModel,
    keep_quantile: float = KEEP_QUANTILE,
    language_col: str = "lang",
) -> DataFrame:
    """Score each document and rank it within its language. Null languages form their own group.

    Returns:
        One row per input row, including duplicates: ``doc_id``, the language, ``n_words``, ``perplexity``,
        ``quantile`` (the fraction of same-language documents with a lower perplexity), ``tier`` (``head``,
        ``middle`` or ``tail``, by tertile) and ``kept`` (whether the quantile is below ``keep_quantile``).
        Ties share a quantile. A text without words has null perplexity, quantile and tier, and is not kept.
        Any other text is kept if its model had no training data. Empty input returns no rows. Each text is
        loaded fully into memory, using about 30 times its size.
    """
    scored_df = model.perplexities(docs, "doc_id", language_col).df
    perplexity_bin = F.floor(F.log("perplexity") * STEPS_PER_NAT)
    binned_df = scored_df.withColumns(
        {"_language": null_safe_key(language_col), "_step": perplexity_bin}
    )
    lower_count_sql = "sum(count) OVER (PARTITION BY _language ORDER BY _step) - count"
    quantiles_df = (
        binned_df.where("_step IS NOT NULL")
        .groupBy("_language", "_step")
        .count()
        .selectExpr(
            "_language",
            "_step",
            f"({lower_count_sql}) / sum(count) OVER (PARTITION BY _language) AS quantile",
        )
    )
    return lookup(binned_df, store(quantiles_df, ["_language", "_step"])).select(
        *scored_df.columns,
        "quantile",
        F.expr("decode(int(quantile * 3), 0, 'head', 1, 'middle', 2, 'tail') AS tier"),
        F.coalesce(F.col("quantile") < keep_quantile, F.col("n_words") > 0).alias(
            "kept"
        ),
    )


def _fold_id() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(2))
