import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starcast.llm import pieces as encoding
from starcast.llm.piece_model import PieceType, PieceModel
from starcast.llm.pieces import decode, encode_documents
from tests.llm.support import make_documents_df, make_edge_case_rows, make_random_text

SNIPPETS = [
    *(
        " ",
        "  ",
        " " * 19,
        "\n",
        "\t",
        "\r\n",
        "a",
        "b",
        "ab",
        "c",
        "the",
        "The",
        "ing",
        "...",
        "====",
        "-",
        "'s",
    ),
    *(
        "2024",
        "é",
        "ß",
        "日本語",
        "🙂",
        "\U0001d11e",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "\x00",
        "ﬁ",
        "Ａ",
        "<sep>",
    ),
]


def encode_protobuf_field(field_number, value):
    """Encode a single field in the Protocol Buffers wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def make_unigram_model(byte_fallback):
    """Build a small unigram model that applies NFKC normalization and collapses whitespace."""
    rng = random.Random(12)
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "f",
        "i",
        "A",
        "ab",
        "▁a",
        "▁ab",
        "bc",
        "abc",
        "the",
        "▁the",
        "t",
        "h",
        "e",
        "<",
        "s",
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("<sep>", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(1, 9), PieceType.NORMAL) for text in texts]
    entries = [
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + encode_protobuf_field(2, score)
            + encode_protobuf_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    specs = encode_protobuf_field(
        2, encode_protobuf_field(3, 1) + encode_protobuf_field(35, int(byte_fallback))
    ) + encode_protobuf_field(3, normalizer.serialized_normalizer_spec())
    return PieceModel.parse(b"".join(entries) + specs)


def make_edge_case_texts():
    rng = random.Random(13)
    mixed_texts = [
        "".join(rng.choices(SNIPPETS, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    return [
        *mixed_texts,
        *(" " * n + "x" for n in range(70)),
        make_random_text(rng, 5000),
        "a▁b",
        "▁",
        "",
    ]


def assert_matches_reference_tokenizer(spark, model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    texts = make_edge_case_texts()
    encoded_df = encode_documents(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    rows = (
        encoded_df.withColumn("decoded", decode("token_ids", model))
        .orderBy("doc_id")
        .collect()
    )
    for row in rows:
        assert row.token_ids == reference.encode(row.text), row.text
        assert row.decoded == reference.decode(row.token_ids), row.text
        assert (row.parity, row.round_trip, row.n_tokens) == (
            True,
            row.decoded == row.text,
            len(row.token_ids),
        )
    return rows


def test_bpe_matches_reference_and_round_trips_except_for_whitespace_marker(
    spark, bpe_model
):
    assert (len(bpe_model.pieces), bpe_model.is_unigram, bpe_model.byte_fallback) == (
        32_000,
        False,
        True,
    )
    assert all(
        row.round_trip == ("▁" not in row.text)
        for row in assert_matches_reference_tokenizer(spark, bpe_model)
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_with_normalizer_matches_reference(spark, byte_fallback):
    assert_matches_reference_tokenizer(spark, make_unigram_model(byte_fallback))


def test_fragment_cache_collisions_and_evictions_do_not_change_token_ids(
    spark, bpe_model, monkeypatch
):
    for name, value in {
        "_SLOTS": 64,
        "REMEMBERED_FRAGMENTS": 300,
        "_ENCODED_BYTES": 500,
    }.items():
        monkeypatch.setattr(encoding, name, value)
    assert_matches_reference_tokenizer(spark, bpe_model)


def test_incorrect_piece_scores_fail_parity_check(spark, bpe_model):
    negated_pieces = [piece._replace(score=-piece.score) for piece in bpe_model.pieces]
    corrupted_model = PieceModel(**vars(bpe_model) | {"pieces": negated_pieces})
    assert (
        not encode_documents(
            make_documents_df(spark, [(1, make_random_text(random.Random(14), 200))]),
            corrupted_model,
        )
        .first()
        .parity
    )


def test_incorrect_normalizer_fails_parity_check(spark, bpe_model):
    corrupted_model = PieceModel(
        **vars(bpe_model) | {"squeezes_spaces": not bpe_model.squeezes_spaces}
    )
    rows = encode_documents(
        make_documents_df(spark, [(1, "one space"), (2, "three   spaces")]),
        corrupted_model,
    ).collect()
    assert {row.doc_id: row.parity for row in rows} == {1: True, 2: False}


def test_decoding_arbitrary_ids_matches_reference(spark, bpe_model):
    rng = random.Random(15)
    reference = SentencePieceProcessor(model_proto=bpe_model.serialized)
    id_sequences = [
        [1, *(rng.randrange(3, rng.choice([259, 32_000])) for _ in range(n % 12)), 0, 2]
        for n in range(300)
    ]
    ids_df = spark.createDataFrame(
        list(enumerate([*id_sequences, [], None, [None, -1, 32_000]])),
        "n int, ids array<int>",
    )
    decoded = [
        text
        for _, text in sorted(ids_df.select("n", decode("ids", bpe_model)).collect())
    ]
    assert decoded == [
        *reference.decode(id_sequences),
        "",
        None,
        reference.decode([0, 0, 0]),
    ]


def test_encoding_handles_edge_cases_and_preserves_columns(spark, bpe_model):
    docs_df = make_documents_df(spark, make_edge_case_rows(), 12).withColumn(
        "token_ids", F.lit("mine")
    )
    rows = encode_documents(docs_df, bpe_model).collect()
    assert len(rows) == len(make_edge_case_rows()) and {row.size for row in rows} == {
        "mine"
    }
    for row in rows:
        actual = row.token_ids, row.n_tokens, row.parity, row.round_trip
        assert actual == {None: (None,) * 4, "": ([], 0, True, True)}.get(
            row.text, (*actual[:2], True, True)
        )
    assert encode_documents(make_documents_df(spark, []), bpe_model).collect() == []


def test_parse_rejects_invalid_and_unsupported_models():
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(b'{"version": "1.0"}')
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(encode_protobuf_field(2, encode_protobuf_field(3, 4)))
