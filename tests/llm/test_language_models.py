import math
import random
import re
from collections import Counter, defaultdict
from statistics import median

import pytest

from starcast.llm import count_join, count_parcels, kneser_ney, quality
from starcast.llm.backoff import backoff_scores
from starcast.llm.quality import fit_quality_model, rank_by_perplexity
from starcast.sources.files import exists
from tests.llm.support import make_documents_df, make_edge_case_rows, make_random_text


def extract_ngrams(text, order, end_tokens=()):
    """Return the n-gram ending at each token, left-padded with None as the start marker."""
    words = re.findall(rb"\S+", (text or "").encode().lower())
    padded = [None] * (order - 1) + words + list(end_tokens if words else ())
    return [
        tuple(padded[start : start + order]) for start in range(len(padded) - order + 1)
    ]


def make_skewed_text(rng, n_words):
    return " ".join(
        make_random_text(rng, 1, rng.choice([3, 20, 400])) for _ in range(n_words)
    )


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(
                ngram
                for text in texts
                for ngram in extract_ngrams(text, order, ["end"])
            )
        }
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = Counter()
        for n, counts in self.counts.items():
            self.discounts[n] = (
                0,
                *kneser_ney.estimate_discounts(Counter(counts.values())),
            )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.freed[context] * lower_order_prob
        ) / self.totals[context]

    def perplexity(self, text):
        ngrams = extract_ngrams(text, self.order, ["end"])
        return (
            math.exp(
                -sum(math.log(self.probability(ngram)) for ngram in ngrams)
                / len(ngrams)
            )
            if ngrams
            else None
        )


def sort_and_flatten(rows):
    """Sort numeric rows and flatten them into one list, replacing nulls with infinity."""
    return sum(
        sorted([math.inf if value is None else value for value in row] for row in rows),
        [],
    )


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts(
        {1: 100, 2: 50, 3: 20, 4: 10}
    ) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        kneser_ney.estimate_discounts({1: 100, 2: 50}) == kneser_ney.FALLBACK_DISCOUNTS
    )


def test_perplexities_and_quantiles_match_reference_implementation(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "MAX_REPLICATED", 60)
    rng = random.Random(3)
    trusted_texts = [make_skewed_text(rng, rng.randint(1, 80)) for _ in range(80)] + [
        None,
        "",
    ]
    rows = [(n, make_skewed_text(rng, rng.randint(1, 50))) for n in range(60)] + [
        (60, trusted_texts[0]),
        *make_edge_case_rows(),
    ]
    reference_model = ReferenceKneserNey(trusted_texts, 3)
    context = reference_model.counts[3].most_common(1)[0][0][:2]
    assert sum(
        reference_model.probability(context + word)
        for word in [*reference_model.counts[1], ("new",)]
    ) == pytest.approx(1)

    model = kneser_ney.fit_kneser_ney(
        make_documents_df(shuffling_spark, list(enumerate(trusted_texts)))
    )
    ranked_rows = rank_by_perplexity(
        make_documents_df(shuffling_spark, rows), model, keep_quantile=0.5
    ).collect()
    expected = [(doc_id, reference_model.perplexity(text)) for doc_id, text in rows]
    assert sort_and_flatten(
        (row.doc_id, row.perplexity) for row in ranked_rows
    ) == pytest.approx(sort_and_flatten(expected), rel=1e-5)

    buckets_by_lang = defaultdict(list)
    for row in ranked_rows:
        if row.perplexity:
            buckets_by_lang[row.lang].append(
                math.floor(1000 * math.log(row.perplexity))
            )
    for row in ranked_rows:
        if row.perplexity is None:
            assert (row.n_words, row.quantile, row.tier, row.kept) == (
                0,
                None,
                None,
                False,
            )
        else:
            n_lower = sum(
                bucket < math.floor(1000 * math.log(row.perplexity))
                for bucket in buckets_by_lang[row.lang]
            )
            assert row.quantile == pytest.approx(
                n_lower / len(buckets_by_lang[row.lang])
            )
            assert (row.kept, row.tier) == (
                row.quantile < 0.5,
                ("head", "middle", "tail")[int(row.quantile * 3)],
            )


def test_documents_are_scored_out_of_fold(spark):
    rng = random.Random(6)
    texts = [make_skewed_text(rng, 80) for _ in range(200)]
    docs = make_documents_df(spark, list(enumerate(texts + texts[:1])))
    model = fit_quality_model(
        docs, spark.range(100).selectExpr("id AS doc_id", "1 AS quality")
    )
    scores = [
        row.perplexity for row in sorted(rank_by_perplexity(docs, model).collect())
    ]
    assert (
        median(scores[:100]) == pytest.approx(median(scores[100:200]), rel=0.1)
        and scores[0] == scores[200]
    )

    fold_by_text = dict(docs.selectExpr("text", "pmod(xxhash64(text), 2)").collect())
    reference_models = [
        ReferenceKneserNey(
            [text for text in texts[:100] if fold_by_text[text] != fold], 3
        )
        for fold in range(2)
    ]
    assert scores[:200] == pytest.approx(
        [reference_models[fold_by_text[text]].perplexity(text) for text in texts],
        rel=1e-5,
    )


def test_large_trusted_corpus_is_counted_in_full(spark):
    # Synthetic two-word texts, padded with spaces to 20 MB in total.
    docs = spark.range(200).selectExpr(
        "id AS doc_id", "concat('word', id, ' shared', space(100000)) AS text"
    )
    model = fit_quality_model(docs, docs.selectExpr("doc_id", "1 AS quality"), order=1)
    # The empty context occurs once per word and once per end-of-text marker.
    assert (
        sum(
            fold_model.weights.df.agg({"occurrences": "max"}).first()[0]
            for fold_model in model.by_half
        )
        == 3 * 200
    )


def test_temporary_models_are_materialized_one_at_a_time(spark, monkeypatch):
    model_dirs = []

    def check_cleanup_and_fit(texts, order):
        assert not any(exists(spark, model_dir) for model_dir in model_dirs)
        model = kneser_ney.fit_kneser_ney(texts, order)
        model_dirs.extend(part.folder.path for part in model.parts)
        return model

    monkeypatch.setattr(quality, "fit_kneser_ney", check_cleanup_and_fit)
    rng = random.Random(7)
    texts = [make_skewed_text(rng, 30) for _ in range(40)]
    docs = make_documents_df(spark, list(enumerate(texts * 3)))
    model = fit_quality_model(
        docs,
        spark.range(30).selectExpr("id AS doc_id", "1 AS quality"),
        order=4,
        keep=False,
    )
    scores = [
        row.perplexity for row in sorted(rank_by_perplexity(docs, model).collect())
    ]
    assert model_dirs and not any(exists(spark, model_dir) for model_dir in model_dirs)

    fold_by_text = dict(docs.selectExpr("text", "pmod(xxhash64(text), 2)").collect())
    reference_models = [
        ReferenceKneserNey(
            [text for text in texts[:30] if fold_by_text[text] != fold], 4
        )
        for fold in range(2)
    ]
    assert scores == pytest.approx(
        [reference_models[fold_by_text[text]].perplexity(text) for text in texts] * 3,
        rel=1e-5,
    )


def test_empty_trusted_corpus_keeps_all_non_blank_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = fit_quality_model(
        docs,
        spark.range(9000, 9010).selectExpr(
            "id AS doc_id", "nullif(id % 2, 1) AS quality"
        ),
    )
    ranked_rows = rank_by_perplexity(docs, model).collect()
    assert len(ranked_rows) == len(make_edge_case_rows())
    assert all(
        row.perplexity is None and row.kept == (row.n_words > 0) for row in ranked_rows
    )
    assert rank_by_perplexity(make_documents_df(spark, []), model).count() == 0


def compute_backoff_score(text, count_fn, n_texts, order):
    def get_count(ngram):
        return n_texts if ngram and ngram[-1] is None else count_fn(ngram)

    def score_ngram(ngram):
        if not ngram:
            return 1 / (get_count(()) + 1)
        return (
            get_count(ngram) / get_count(ngram[:-1])
            if get_count(ngram)
            else 0.4 * score_ngram(ngram[1:])
        )

    return sum(math.log10(score_ngram(ngram)) for ngram in extract_ngrams(text, order))


def count_all_ngrams(texts, order):
    return Counter(
        ngram[start:]
        for text in texts
        for ngram in extract_ngrams(text, order)
        for start in range(order + 1)
    )


@pytest.mark.parametrize(("order", "max_ranges"), [(1, 1000), (4, 1000), (3, 2)])
@pytest.mark.parametrize("as_rows", [True, False])
def test_backoff_scores_use_leave_one_out_counts(
    shuffling_spark, monkeypatch, order, max_ranges, as_rows
):
    monkeypatch.setattr(count_parcels, "MAX_RANGES", max_ranges)
    monkeypatch.setattr(count_join, "KEYS_PER_GROUP", 5000)
    rng = random.Random(4)
    rows = [
        (n, make_skewed_text(rng, rng.randint(1, 60))) for n in range(150)
    ] + make_edge_case_rows()
    corpus_counts = count_all_ngrams([text for _, text in rows], order)
    n_texts = sum(bool(extract_ngrams(text, 1)) for _, text in rows)
    expected = []
    for doc_id, text in rows:
        doc_counts = count_all_ngrams([text], order)
        expected.append(
            (
                doc_id,
                compute_backoff_score(
                    text,
                    lambda ngram, doc_counts=doc_counts: corpus_counts[ngram]
                    - doc_counts[ngram],
                    n_texts - 1,
                    order,
                ),
            )
        )
    scored_df = backoff_scores(
        make_documents_df(shuffling_spark, rows), order=order, as_rows=as_rows
    )
    assert sort_and_flatten(
        scored_df.select("doc_id", "log10_score").collect()
    ) == pytest.approx(sort_and_flatten(expected))


def test_backoff_scores_against_another_corpus(spark):
    rng = random.Random(5)
    rows, corpus = (
        [(n, make_skewed_text(rng, 40)) for n in range(size)] for size in (10, 100)
    )
    counts = count_all_ngrams([text for _, text in corpus], 3)
    expected = [
        (doc_id, compute_backoff_score(text, counts.__getitem__, 100, 3))
        for doc_id, text in rows
    ]
    scored_df = backoff_scores(
        make_documents_df(spark, rows), make_documents_df(spark, corpus)
    ).select("doc_id", "log10_score")
    assert sort_and_flatten(scored_df.collect()) == pytest.approx(
        sort_and_flatten(expected)
    )


def test_backoff_scores_handle_empty_input_and_null_text(spark):
    assert backoff_scores(make_documents_df(spark, [])).count() == 0
    assert [
        tuple(row)
        for row in backoff_scores(make_documents_df(spark, [(1, None)])).collect()
    ] == [(1, 0, 0, 0, 0, None)]
