import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.bucket_refinement import sort_suffixes
from starcast.llm.repeats import bytes_outside_spans, find_repeats, remove_repeats
from tests.llm.support import (
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    apply_random_edits,
)


def find_repeats_brute_force(texts, min_length):
    """Yield the repeated spans and remaining bytes of each text by counting all sliding byte windows."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[offset : offset + min_length]
        for data in encoded
        for offset in range(len(data) - min_length + 1)
    )
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if window_counts[data[offset : offset + min_length]] > 1:
                repeat_mask[offset : offset + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", repeat_mask))
        yield spans, bytes(
            byte
            for byte, is_repeated in zip(data, repeat_mask, strict=True)
            if not is_repeated
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    repeats_df = find_repeats(make_documents_df(spark, rows), min_length, **options)
    actual = repeats_df.select(
        "doc_id", "spans", bytes_outside_spans("text", "spans")
    ).collect()
    expected = zip(
        rows,
        find_repeats_brute_force([text for _, text in rows], min_length),
        strict=True,
    )
    assert Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in actual
    ) == Counter((doc_id, *result) for (doc_id, _), result in expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\x00", max_size=60), min_size=1, max_size=5), st.integers(1, 25)
)
def test_sort_suffixes_ranks_by_prefix(texts, depth):
    texts = [text.encode() for text in [*texts, texts[0][3:]]]
    suffixes = [text[offset:] for text in texts for offset in range(len(text))]
    suffix_lengths = np.array([len(suffix) for suffix in suffixes], int)
    ranks, repeated_offsets = sort_suffixes(
        np.frombuffer(b"".join(texts), np.uint8), suffix_lengths, depth
    )
    windows = {
        offset: suffix[:depth]
        for offset, suffix in enumerate(suffixes)
        if len(suffix) >= depth
    }
    window_counts = Counter(windows.values())
    assert sorted(repeated_offsets) == [
        offset for offset, window in windows.items() if window_counts[window] > 1
    ]
    assert sorted(windows, key=ranks.__getitem__) == sorted(windows, key=windows.get)


def test_duplicates_shared_passages_and_periodic_text_match_brute_force(spark):
    rng = random.Random(16)
    original = make_random_text(rng, 400)
    passage = make_random_text(rng, 100)
    texts = [
        original,
        original,
        apply_random_edits(rng, original, 6),
        "ab" * 100 + "a",
        "cd" * 101,
        "é" * 150,
    ]
    texts += [
        f"{make_random_text(rng, 30)} {passage} {make_random_text(rng, n)}"
        for n in range(12)
    ]
    for size in (199, 200, 201):
        shared_text = make_random_text(rng, 90)[:size]
        texts += [f"<{shared_text}>", f"{make_random_text(rng, 40)}[{shared_text}"]
    repeated_text = make_random_text(rng, 60)
    split_text = make_random_text(rng, 90)[:300]
    texts += [
        f"{repeated_text}|{make_random_text(rng, 40)}/{repeated_text}",
        split_text,
        split_text[:150],
        split_text[150:],
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *make_edge_case_rows()], 200)


def test_skewed_buckets_are_split_without_losing_repeats(shuffling_spark):
    rng = random.Random(17)
    long_passage = make_random_text(rng, 20)
    short_passage = make_random_text(rng, 20)[:45]
    texts = [
        f"{make_random_text(rng, 6, 4)} {rng.choice([long_passage, short_passage])} {make_random_text(rng, 6, 4)}"
        for _ in range(200)
    ]
    texts += ["".join(rng.choices("ab", [30, 1], k=300)) for _ in range(20)]
    assert_matches_brute_force(
        shuffling_spark, [*enumerate(texts), (0, texts[0])], 48, max_bucket=3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "abc"), (3, "xbcd")]])
def test_empty_and_small_inputs_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 2)


def test_remove_repeats_respects_character_boundaries_and_preserves_other_columns(
    spark,
):
    shared_text = "0123456789"
    rows = [
        (1, f"aé{shared_text}èb"),
        (2, f"cũ{shared_text}éd"),
        (3, None),
        (4, "untouched text"),
    ]
    deduplicated_df = remove_repeats(make_documents_df(spark, rows), 10)
    expected = [(1, "ab"), (2, "cd"), (3, None), (4, "untouched text")]
    assert collect_multiset(
        deduplicated_df, "doc_id", "text", "row", "id_key"
    ) == Counter((*row, "mine", "mine") for row in expected)
