"""Test encoding and decoding parity between the reimplemented tokenizer and the sentencepiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfcast.llm.piece_codec import (
    ParityError,
    PieceCodec,
    decode_ids,
    encode_texts,
    load_piece_model,
)
from shelfcast.llm.piece_model import PieceType, PieceModel
from shelfcast.runtime import create_local_dataframe
from tests.checks import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents, random_text

FRAGMENTS = [*" ▁abcéﬁＡ\n\t🙂", "  ", "ab", "<s>", "<unk>", "<0x41>", "<sep>", "12"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)
hypothesis_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def field(field_number, value):
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    return encode_varint(8 * field_number) + encode_varint(value)


def make_unigram_model(byte_fallback, normalizer=b"", more_pieces=()):
    """Build the serialized protobuf for a small unigram model with random scores."""
    rng = random.Random(13)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("<sep>", 0.0, PieceType.USER_DEFINED),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    vocab = [*"▁abcfiAsunk<>0x41", "▁a", "ab", "▁ab", "bc", "ca", "fi", *more_pieces]
    pieces += [(text, -rng.uniform(2, 9), PieceType.NORMAL) for text in vocab]
    entries = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    ]
    return (
        b"".join(entries)
        + field(2, field(3, 1) + field(35, byte_fallback))
        + field(3, normalizer)
    )


@pytest.fixture(scope="module")
def model(spark):
    return load_piece_model(spark)


@pytest.fixture(
    scope="module",
    params=["bpe", "unigram", "byte fallback", "across words", "character map"],
)
def both(request, model):
    serialized = {
        "bpe": model,
        "unigram": make_unigram_model(0),
        "byte fallback": make_unigram_model(1, field(3, 0) + field(4, 0)),
        "across words": make_unigram_model(0, more_pieces=["b▁a"]),
        "character map": make_unigram_model(
            1,
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec(),
        ),
    }[request.param]
    return PieceCodec(serialized), SentencePieceProcessor(model_proto=serialized)


@hypothesis_settings
@given(TEXTS)
def test_encoding_parity(both, texts):
    codec, reference = both
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        reference.encode(text) for text in texts
    ]


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 300), max_size=8), max_size=5))
def test_decoding_parity_for_any_ids(both, id_lists):
    codec, reference = both
    id_lists = [[token_id % len(reference) for token_id in ids] for ids in id_lists]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [reference.decode(ids) if ids else "" for ids in id_lists]


def test_round_trip_of_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        " " * 1000,
        random_text(random.Random(14), 100_000),
        "a▁marker",
    ]
    actual = sorted(
        decode_ids(
            encode_texts(
                make_documents(spark, enumerate(texts)), model, verify_every=1
            ),
            model,
        ).collect()
    )
    assert [row.decoded for row in actual] == [*texts[:-1], "a marker"]
    assert [row.round_trip for row in actual] == [True] * (len(texts) - 1) + [False]
    assert [row.token_ids for row in actual[:2]] == [None, []]
    assert all(row.n_tokens == len(row.token_ids or []) for row in actual)


def test_invalid_ids_decode_as_unknown(spark, model):
    decoded_df = decode_ids(
        create_local_dataframe(spark, [([None, -1, 10**6],)], "token_ids array<int>"),
        model,
    )
    assert_rows_equal(decoded_df.select("decoded"), [(" ⁇ " * 3,)])


def test_raises_on_parity_mismatch_or_corrupt_model(model):
    with pytest.raises(ParityError):
        PieceCodec(make_unigram_model(0)).verify(pa.array(["ab"]), pa.array([[3, 3]]))
    for corrupt_model in (b"", model[:1001], b"not a model"):
        with pytest.raises(ValueError):
            PieceModel.parse(corrupt_model)
