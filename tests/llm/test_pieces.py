"""Test SentencePiece encoding and decoding against the reference library and by round trip."""

import random
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import get_final_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from waitscope.llm import piece_model, pieces
from waitscope.sources.tables import create_literal_table

MODEL = "piece_bpe_32k.model"


def encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def make_synthetic_model(
    model_type: int, dummy_prefix: int, collapse_whitespace: int, fallback: int = 1
) -> bytes:
    """Serialize a synthetic model in which segmentations with different pieces never tie on score."""
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "ca",
        "c▁a",
        "c▁",
        "cé",
    ]
    entries = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    entries += [(f"<0x{byte:02X}>", 0.0, piece_model.BYTE) for byte in range(256)]
    entries += [
        (text, -1 - random.Random(text).random() * 3, piece_model.NORMAL)
        for text in texts
    ]
    return b"".join(
        [
            *(
                encode_protobuf_field(
                    1,
                    encode_protobuf_field(1, text.encode())
                    + encode_protobuf_field(2, score)
                    + encode_protobuf_field(3, piece_type),
                )
                for text, score, piece_type in entries
            ),
            encode_protobuf_field(
                2,
                encode_protobuf_field(3, model_type)
                + encode_protobuf_field(35, fallback),
            ),
            encode_protobuf_field(
                3,
                encode_protobuf_field(1, b"identity")
                + encode_protobuf_field(3, dummy_prefix)
                + encode_protobuf_field(4, collapse_whitespace),
            ),
        ]
    )


@cache
def codecs(*options: int):
    model = (
        make_synthetic_model(*options)
        if options
        else Path(get_tokenizer_path(MODEL)).read_bytes()
    )
    return (
        pieces._Encoder(model),
        pieces._Decoder(model),
        SentencePieceProcessor(model_proto=model),
    )


def assert_matches_sentencepiece(texts: list[str], *options: int) -> None:
    encoder, decoder, reference = codecs(*options)
    ids = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(row_ids) or "" for row_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("aelnst .=-\n▁é", max_size=60), min_size=1, max_size=5)
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(texts):
    assert_matches_sentencepiece(texts)


def test_tie_breaking_on_repeated_characters_matches_sentencepiece():
    assert_matches_sentencepiece([f"a{c * n}b" for c in " =.a-" for n in range(40)])


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@pytest.mark.parametrize(("dummy_prefix", "collapse"), [(1, 1), (1, 0), (0, 1), (0, 0)])
def test_model_types_and_normalizer_options(model_type, dummy_prefix, collapse):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aabbcc  éz", k=rng.randint(0, 7))) for _ in range(400)
    ]
    assert_matches_sentencepiece(texts, model_type, dummy_prefix, collapse)


def test_corpus_round_trips_without_shuffle(spark):
    rng = random.Random(7)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 500)]),
        (3, "one"),
        (None, "no id"),
    ]
    model_path = get_tokenizer_path(MODEL)
    decoded_df = pieces.decode(
        pieces.encode(with_conflicting_columns(corpus(spark, rows)), model_path),
        model_path,
    )
    reference = SentencePieceProcessor(model_file=model_path)
    assert decoded_df.collect() == [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert "Exchange" not in get_final_plan(decoded_df)


def test_verification_flags_literal_metaspace_as_round_trip_failure(spark):
    docs = corpus(spark, enumerate(["a b", "a\u2581b", None]))
    rows = pieces.encode(docs, get_tokenizer_path(MODEL), verify=True).collect()
    assert [row[2:] for row in rows] == [("a b", True), ("a b", False), ("", True)]


def test_decodes_null_special_and_invalid_ids(spark):
    model_path = get_tokenizer_path(MODEL)
    reference = SentencePieceProcessor(model_file=model_path)
    word_id = reference.piece_to_id("▁word")
    lead_byte_id = reference.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [0],
        [None],
        [-5],
        [32_000],
    ]
    ids_df = create_literal_table(
        spark, {"ids": "array<int>"}, [[ids] for ids in id_lists]
    )
    texts = [row.text for row in pieces.decode(ids_df, model_path).collect()]
    assert texts == ["", "", "word word", "word\ufffd", *[" ⁇ "] * 4]


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="no byte fallback"):
        piece_model.parse_model(make_synthetic_model(1, 1, 1, fallback=0))


def test_empty_corpus_returns_no_rows(spark):
    model_path = get_tokenizer_path(MODEL)
    assert pieces.decode(
        pieces.encode(corpus(spark, []), model_path), model_path
    ).isEmpty()
