import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext

from starcast.llm.decontamination import (
    LeakSettings,
    _LeakFinder,
    _ItemIndex,
    find_leaks,
    split_question_answer,
)
from starcast.llm.wand import BLOCK_ENTRIES, Bm25Index, Searcher
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    apply_random_edits,
)

ITEMS_SCHEMA = "item_id bigint, question string, answer string"


def compute_relative_bm25(entries):
    """Yield each entry's BM25 term weights, normalized by the entry's score against itself."""
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / avg_length)
        weights = {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield {term: weight / sum(weights.values()) for term, weight in weights.items()}


def find_leaks_brute_force(text, items, settings):
    """Yield (item_id, question_overlap, answer_overlap) per leak by comparing every passage with every item."""
    words, stride = text.split(), settings.stride
    passages = [
        range(max(center - stride, 0) + 1, min(center + stride, len(words)) + 1)
        for center in range(0, 3000, stride)
    ]
    lengths = range(1, settings.ngram + 1)
    passage_ngrams = [
        {tuple(words[max(end - n, 0) : end]) for n in lengths for end in ends}
        for ends in passages
        if ends
    ]
    for item_id, *fields in items:
        matches = []
        for ngrams in passage_ngrams:
            counts = []
            overlaps = []
            meets_min_overlap = False
            for field in map(str.split, fields):
                n = min(settings.ngram, len(field))
                starts = [
                    start
                    for start in range(len(field) - n + 1)
                    if tuple(field[start : start + n]) in ngrams
                ]
                counts.append(len({start + k for start in starts for k in range(n)}))
                overlaps.append(counts[-1] / len(field) if field else None)
                meets_min_overlap |= (
                    bool(field)
                    and counts[-1] / min(len(field), stride) >= settings.min_overlap
                )
            matches += [(sum(counts), overlaps)] * (
                sum(counts) >= settings.min_words and meets_min_overlap
            )
        if matches:
            yield item_id, *max(matches, key=lambda leak: leak[0])[1]


def make_leak_finder(items, settings):
    """Build the leak finder that a Spark task uses to search its texts."""
    table = pa.table(
        list(map(list, zip(*items, strict=True))), ["item_id", "question", "answer"]
    )
    return _LeakFinder(_ItemIndex.build(table, settings), settings)


def test_queries_every_passage_and_prunes_clean_passages(monkeypatch):
    rng, stride, captured = random.Random(23), 64, {}
    original_search = Searcher.search
    original_wand = Searcher._wand
    monkeypatch.setattr(
        Searcher,
        "search",
        lambda *args, **kwargs: captured.update(asked=args[1])
        or original_search(*args, **kwargs),
    )
    monkeypatch.setattr(
        Searcher,
        "_wand",
        lambda *args: captured.update(blocks=args[3]) or original_wand(*args),
    )
    # All items and passages share a common phrase, so each query has postings in every block.
    items = [
        (n, f"{make_random_text(rng, 12)} of the {make_random_text(rng, 12)}", "")
        for n in range(200)
    ]
    texts = [
        " ".join(f"of the {make_random_text(rng, 8)}" for _ in range(50))
        for _ in range(30)
    ] + [items[7][1]]

    leaks = (
        make_leak_finder(items, LeakSettings(stride=stride))
        .find(pa.array(texts))
        .to_pylist()
    )
    n_passages = sum(len(text.split()) // stride + 2 for text in texts)
    assert set(captured["asked"]) == set(range(n_passages))
    assert len(captured["blocks"]) < 0.01 * n_passages * len(items) / BLOCK_ENTRIES
    assert not any(leaks[:-1])
    assert [(leak["item_id"], leak["score"]) for leak in leaks[-1]] == [
        (7, pytest.approx(1))
    ]


@pytest.mark.parametrize(
    "ngram, stride, min_words", [(1, 5, 2), (2, 3, 4), (3, 8, 2), (4, 16, 8), (6, 2, 5)]
)
def test_retrieves_quotes_spanning_passage_boundaries(ngram, stride, min_words):
    rng = random.Random(ngram)
    settings = LeakSettings(ngram=ngram, stride=stride, min_words=min_words)
    items = [
        (n, make_random_text(rng, 1 + n % 19, 40), make_random_text(rng, n % 4, 40))
        for n in range(38)
    ]
    texts = [""]
    for _, question, answer in items * 3:
        words = question.split()
        quote = " ".join(words[rng.randint(0, len(words) // 2) :])
        texts.append(
            f"{make_random_text(rng, rng.randint(0, 20), 40)} {quote} {make_random_text(rng, rng.randint(0, 2), 40)} {answer}"
        )

    actual = make_leak_finder(items, settings).find(pa.array(texts)).to_pylist()
    expected = [list(find_leaks_brute_force(text, items, settings)) for text in texts]
    assert sum(map(bool, expected)) > 30
    assert [
        [
            (leak["item_id"], leak["question_overlap"], leak["answer_overlap"])
            for leak in leaks
        ]
        for leaks in actual
    ] == expected


def test_per_entry_thresholds_let_wand_skip_most_blocks(monkeypatch):
    entries = [[0, 1, *range(10 * n + 2, 10 * n + 12)] for n in range(400)]
    index = Bm25Index.build(np.array(sum(entries, []), np.uint64), np.full(400, 12))
    entry_thresholds = np.where(np.arange(400) == 0, 1e-6, 0.4)
    original_wand = Searcher._wand
    block_counts = []
    monkeypatch.setattr(
        Searcher,
        "_wand",
        lambda *args: block_counts.append(len(args[3])) or original_wand(*args),
    )
    for searcher, threshold in (Searcher(index), entry_thresholds.min()), (
        Searcher(index.divided_by(entry_thresholds)),
        1,
    ):
        term_ids = searcher.term_numbers(np.array(entries[200], np.uint64))
        _, entry_ids, _ = searcher.search(np.zeros(12, int), term_ids, threshold)
    assert block_counts == [100, 2] and sorted(entry_ids) == [0, 200]


def test_ignores_distant_fragments_but_detects_long_items(spark):
    rng = random.Random(22)
    short_question_words = make_random_text(rng, 18).split()
    long_question = make_random_text(rng, 2000)
    fragments = [
        " ".join(short_question_words[start : start + 4]) for start in (12, 6, 0)
    ]
    texts = [
        f" {make_random_text(rng, 5000)} ".join(fragments),
        f" {make_random_text(rng, 5)} ".join(fragments),
        f"{make_random_text(rng, 99)} {long_question}",
    ]
    items = spark.createDataFrame(
        [(1, " ".join(short_question_words), None), (2, long_question, None)],
        ITEMS_SCHEMA,
    )
    result_rows = (
        find_leaks(make_documents_df(spark, list(enumerate(texts))), items)
        .orderBy("doc_id")
        .collect()
    )
    assert [[leak.item_id for leak in row.leaks] for row in result_rows] == [
        [],
        [1],
        [2],
    ]


@pytest.mark.parametrize("threshold", [0.07, 0.3, 0.61, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(18)
    entries = [(rng.zipf(1.2, n) % 900).tolist() for n in rng.integers(1, 30, 203)]
    queries = [
        (rng.zipf(1.2, n) % 1200).tolist() for n in rng.integers(0, 150, 120)
    ] + entries[:10]
    searcher = Searcher(
        Bm25Index.build(
            np.array(sum(entries, []), np.uint64), np.array(list(map(len, entries)))
        )
    )
    term_ids = searcher.term_numbers(np.array(sum(queries, []), np.uint64))
    query_ids = np.repeat(np.arange(len(queries)), list(map(len, queries)))
    hit_queries, hit_entries, hit_scores = searcher.search(
        query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold
    )

    reference_scores = {
        (query_id, entry_id): sum(weights.get(term, 0) for term in set(query_terms))
        for entry_id, weights in enumerate(compute_relative_bm25(entries))
        for query_id, query_terms in enumerate(queries)
    }
    expected = {
        pair: score
        for pair, score in reference_scores.items()
        if score >= threshold - 1e-12
    }
    assert len(hit_scores) == len(expected) >= 10
    assert dict(
        zip(zip(hit_queries, hit_entries, strict=True), hit_scores, strict=True)
    ) == pytest.approx(expected)


@pytest.mark.parametrize("max_index_bytes", [10**6, 9000])
def test_detects_leaks_at_any_position_without_false_positives(spark, max_index_bytes):
    rng = random.Random(19)
    items = [
        (
            n,
            make_random_text(rng, rng.randint(10, 90)),
            make_random_text(rng, rng.randint(1, 12)),
        )
        for n in range(40)
    ]
    items += [
        (40, make_random_text(rng, 40), make_random_text(rng, 40)),
        (41, make_random_text(rng, 20), None),
        (None, None, None),
        (42, "x", ""),
    ]
    rows, expected = make_edge_case_rows(), {}
    for n in range(200):
        item_id, question, answer = items[n % 40]
        rows.append(
            (
                n,
                f"{make_random_text(rng, n)} {question.upper()}? “{answer}” {make_random_text(rng, n % 3 * 50)}",
            )
        )
        expected[n] = [(item_id, 1, 1)]
    _, question, answer = items[40]
    shuffled = " ".join(rng.sample(question.split(), 40))
    rows += [
        (200, question),
        (201, f"{make_random_text(rng, 50_000)} {answer}"),
        (202, items[41][1]),
        (203, shuffled),
    ]
    rows += [
        (
            204,
            f"{items[1][1]} {items[1][2]} {make_random_text(rng, 500)} {items[0][1]}",
        ),
        (205, apply_random_edits(rng, question, 3)),
    ]
    expected |= {
        200: [(40, 1, 0)],
        201: [(40, 0, 1)],
        202: [(41, 1, None)],
        204: [(0, 1, 0), (1, 1, 1)],
    }
    expected[205] = [(40, pytest.approx(0.85, abs=0.15), 0)]

    benchmark = spark.createDataFrame(items + items[:3], ITEMS_SCHEMA)
    result_rows = find_leaks(
        make_documents_df(spark, rows), benchmark, max_index_bytes=max_index_bytes
    ).collect()
    assert len(result_rows) == len(rows)
    assert expected == {
        row.doc_id: [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in result_rows
        if row.contaminated
    }


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(ngram=3, min_overlap=0.3, min_words=2, stride=100)],
)
def test_retrieval_matches_brute_force(spark, settings):
    rng = random.Random(20)
    items, texts = [], []
    for n in range(60):
        n_words, n_answer = rng.randint(15, 40), n % 15
        # The first half of each question consists of common words, which contribute little to its BM25 score.
        n_common = -(-(n_words - n_answer) // 2)
        common_words = make_random_text(rng, n_common, 12).split()
        answer = make_random_text(rng, n_answer)
        question = [
            *common_words,
            *make_random_text(rng, n_words - n_answer - n_common).split(),
        ]
        items.append((n, " ".join(question), answer))
        padded_fragments = [
            f"{' '.join(question[at : at + 4])} {make_random_text(rng, 120)}"
            for at in range(0, len(question), 4)
        ]
        quotes = [
            question,
            [answer],
            common_words,
            padded_fragments,
            [*question[:7], make_random_text(rng, 300), answer],
        ]
        texts += [
            f"{make_random_text(rng, rng.randint(0, 150))} {' '.join(quote)} {make_random_text(rng, 30)}"
            for quote in quotes
        ]

    result_df = find_leaks(
        make_documents_df(spark, list(enumerate(texts))),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        settings,
    )
    expected = [list(find_leaks_brute_force(text, items, settings)) for text in texts]
    assert 150 < sum(map(bool, expected)) < len(texts)
    assert expected == [
        [
            (leak.item_id, leak.question_overlap, leak.answer_overlap)
            for leak in row.leaks
        ]
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_searches_index_shards_sequentially_and_merges_leaks(spark, monkeypatch):
    calls = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: calls.append("share") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: calls.append("destroy") or original_destroy(*args),
    )
    rng = random.Random(21)
    items = [(n, make_random_text(rng, 12), make_random_text(rng, 3)) for n in range(3)]
    all_questions = " ".join(question for _, question, _ in items)
    rows = [
        (1, all_questions),
        (1, all_questions),
        (None, all_questions),
        (1, items[2][1]),
        (1, None),
    ]
    docs = make_documents_df(spark, rows)
    result_df = find_leaks(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), max_index_bytes=1
    )
    assert calls == ["share", "destroy"] * 3 and result_df.columns == docs.columns
    assert sorted(
        [leak.item_id for leak in row.leaks] for row in result_df.collect()
    ) == [[], *[[0, 1, 2]] * 3, [2]]


@pytest.mark.parametrize(
    "items", [[], [(1, None, "?!")], [(1, "a short question", "yes")]]
)
def test_edge_case_inputs_have_no_leaks(spark, items):
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    result_rows = find_leaks(
        make_documents_df(spark, make_edge_case_rows(), 12), benchmark
    ).collect()
    assert [(row.leaks, row.contaminated) for row in result_rows] == [
        ([], False)
    ] * len(make_edge_case_rows())
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["One. Two?\nThree.", "Only one. ", None]
    split_df = (
        split_question_answer(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select("question", "answer")
    )
    assert list(map(tuple, split_df.collect())) == [
        ("One. Two?\n", "Three."),
        ("Only one. ", ""),
        (None, None),
    ]
