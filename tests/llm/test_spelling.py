"""Tests for spelling groups against a brute-force all-pairs reference. All words and misspellings are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from starcast.llm.spelling import count_words, group_spellings, extract_words
from starcast.operators import skew
from starcast.operators.reports import constant_rows
from tests.llm.support import collect_multiset, make_documents_df, make_edge_case_rows


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    prefix_length = next(
        (i for i, pair in enumerate(zip(a, b, strict=False)) if pair[0] != pair[1]),
        len(a),
    )
    return a != b and a[prefix_length + (len(a) == len(b)) :] == b[prefix_length + 1 :]


def group_words_brute_force(counts):
    return build_expected_groups(
        counts,
        {
            word: [
                candidate for candidate in counts if is_one_edit_apart(word, candidate)
            ]
            for word in counts
        },
    )


def build_expected_groups(counts, neighbors):
    top_neighbors = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def vocabulary(spark, rows):
    conflicting_columns = {
        name: F.lit("mine") for name in ("key", "form", "root", "other", "reduced")
    }
    return constant_rows(spark, list(rows), "word string, n bigint").withColumns(
        conflicting_columns
    )


@pytest.mark.parametrize(("session", "symbols"), [("spark", 8), ("shuffling_spark", 2)])
def test_groups_match_brute_force(request, monkeypatch, session, symbols):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 150)
    rng = random.Random(symbols)
    counts = {
        "".join(rng.choices("abzé日🙂", k=rng.randint(1, 6))): 2 ** rng.randrange(9)
        for _ in range(900)
    }
    groups_df = group_spellings(
        vocabulary(request.getfixturevalue(session), counts.items()), symbols=symbols
    )
    assert sorted(groups_df.collect()) == group_words_brute_force(counts)


def test_grouping_handles_long_chains_long_words_and_hash_collisions(spark):
    chain_counts = {"x" * length: 2**length for length in range(1, 12)}
    # These two words have the same polynomial hash for any odd base.
    colliding_words = [
        "".join(letters[n.bit_count() % 2] for n in range(2048))
        for letters in ("ab", "ba")
    ]
    counts = chain_counts | {
        colliding_words[0]: 9,
        colliding_words[1]: 9,
        colliding_words[0][1:]: 4,
        colliding_words[1][:900] + colliding_words[1][901:]: 5,
    }
    edge_case_rows = [
        (None, 5),
        ("", 5),
        ("uncounted", None),
        ("never", 0),
        ("twice", 2),
        ("twice", 2),
    ]
    groups_df = group_spellings(vocabulary(spark, [*counts.items(), *edge_case_rows]))
    assert sorted(groups_df.collect()) == group_words_brute_force(counts | {"twice": 4})
    assert group_spellings(vocabulary(spark, [])).collect() == []


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    rows = [
        (1, "Hello, HELLO-hello2world ÉCOLE école a×b÷cd four"),
        (2, "École"),
        (2, "École"),
        (3, None),
        (4, ""),
    ]
    words_df = extract_words(make_documents_df(spark, rows))
    assert dict(count_words(words_df).collect()) == {"hello": 3, "École": 3}
    assert {
        word for word, _ in collect_multiset(count_words(words_df, min_count=1))
    } == {"hello", "world", "École", "école", "a×b÷cd"}
    assert ("w" * 5000, 1) in collect_multiset(
        count_words(
            extract_words(make_documents_df(spark, make_edge_case_rows())), min_count=1
        )
    )
