"""Helpers for building small, fully synthetic test corpora."""

import random
import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "rank",
        "size",
        "count",
        "offset",
        "data",
        "node",
        "root",
        "first",
        "block",
        "lot",
        "start",
    ),
    *(
        "id_key",
        "text_key",
        "row_id",
        "shard",
        "spans",
        "leaks",
        "contaminated",
        "findings",
        "score",
        "n_words",
    ),
]


def make_random_text(rng, n_words, vocab_size=3000):
    """Generate text by sampling words from a fixed vocabulary."""
    return " ".join(_VOCABULARY[rng.randrange(vocab_size)] for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = make_random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_edge_case_rows():
    """Generate rows with null, empty, blank, tiny and very long texts, plus null ids and duplicate ids and rows."""
    rng = random.Random(99)
    duplicate_text = make_random_text(rng, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, "ÄÖ 日本語 🙂 \x00 “Quoted” — ÉTÉ."),
        (9006, make_random_text(rng, 30_000)),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9008, make_random_text(rng, 50)),
        (9008, make_random_text(rng, 50)),
        (None, make_random_text(rng, 50)),
        (None, None),
        (-(2**63), "w" * 5000),
        (2**62, "la " * 700),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a documents DataFrame from (id, text) rows, with some null languages and sources and conflicting columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    metadata_columns = {
        "lang": F.expr("if(doc_id % 7 = 0, NULL, 'en')"),
        "source": F.expr("nullif(string(pmod(doc_id, 3)), '2')"),
        "n_chars": F.length("text").cast("bigint"),
        "attributes": F.create_map(F.lit("made"), F.lit("up")),
    }
    conflicting_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(metadata_columns | conflicting_columns)
    )


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def find_connected_components(n_nodes, edges):
    """Return the connected component, as a set, of each node from 0 to ``n_nodes - 1``."""
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(values):
    """Return the minimum non-null value, or None if there is none."""
    return min((value for value in values if value is not None), default=None)


def _build_vocabulary():
    rng = random.Random(0)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
        for _ in range(3000)
    ]


_VOCABULARY = _build_vocabulary()
