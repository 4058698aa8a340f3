"""Tests that converted tokenizers match SentencePiece on full texts. Small models are synthetic."""

import random
import struct
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from casetide.llm import piece_model as proto
from casetide.llm import tokenization
from casetide.llm.piece_model import PieceModel
from casetide.llm.queries import DOCUMENTS, default_model_file, token_ids
from casetide.llm.tokenization import Codec, with_text, with_token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"aabbc   \n\t▁éﬁ😀=",
    " " * 7,
    "<s>",
    " <s>",
    "<unk>",
    "<0x41>",
    "the",
    "[sep]",
]


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number << 3 | proto.FIXED32) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return (
            encode_varint(number << 3 | proto.DELIMITED)
            + encode_varint(len(value))
            + value
        )
    return encode_varint(number << 3 | proto.VARINT) + encode_varint(value)


def build_model_proto(
    algorithm, fallback=True, prefix=True, squeeze=False, nfkc=False, more=()
):
    rng = random.Random(7)
    texts = [
        "▁",
        *("".join(letters) for n in (1, 2, 3) for letters in product("abc", repeat=n)),
    ]
    texts += [*"<>0x41[]sep", *(f"▁{text}" for text in texts[:9])]
    pieces = [("<unk>", 0.0, proto.UNKNOWN), ("<s>", 0.0, proto.CONTROL), *more]
    pieces += [(f"<0x{byte:02X}>", 0.0, proto.BYTE) for byte in range(256 * fallback)]
    # Use multiples of 1/1024 so that scores sum exactly in both single and double precision.
    scores = (-number / 1_024 for number in rng.sample(range(2_000, 9_000), len(texts)))
    pieces += [(text, score, proto.NORMAL) for text, score in zip(texts, scores)]
    rules = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        * nfkc
    )
    flags = field(proto.ADD_DUMMY_PREFIX, prefix) + field(
        proto.REMOVE_EXTRA_WHITESPACES, squeeze
    )
    trainer_spec = field(proto.MODEL_TYPE, algorithm) + field(
        proto.BYTE_FALLBACK, fallback
    )
    serialized = (
        b"".join(map(field, (1, 2, 3), (text.encode(), *rest)))
        for text, *rest in pieces
    )
    return (
        b"".join(field(proto.PIECES, piece) for piece in serialized)
        + field(proto.TRAINER_SPEC, trainer_spec)
        + field(
            proto.NORMALIZER_SPEC, rules + flags + field(proto.ESCAPE_WHITESPACES, True)
        )
    )


def assert_parity(model_proto, texts):
    codec = Codec(model_proto)
    original = SentencePieceProcessor(model_proto=model_proto)
    for batch in (texts[::2], texts[1::2]):
        encoded = codec.encode(pa.array([text.encode() for text in batch]))
        assert encoded.field("token_ids").to_pylist() == original.encode(batch)
        assert all(encoded.field("parity").to_pylist())
    return codec


def random_texts(count):
    rng = random.Random(8)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(20))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_file=default_model_file())


def test_default_model_parity_on_repeated_characters_and_special_tokens(
    original, monkeypatch
):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 100)
    runs = [
        char * n + suffix
        for char in " -=*.a"
        for n in range(50)
        for suffix in ("", "x")
    ]
    codec = assert_parity(
        original.serialized_model_proto(), texts := runs + random_texts(3_000)
    )
    encoded = codec.encode(pa.array([text.encode() for text in texts]))
    assert encoded.field("round_trip").to_pylist() == [
        "▁" not in text for text in texts
    ]
    decoded = codec.decode(encoded.field("token_ids")).to_pylist()
    assert decoded == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("algorithm", [proto.UNIGRAM, proto.BPE])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"fallback": False},
        {"prefix": False},
        {"squeeze": True},
        {"squeeze": True, "nfkc": True},
        {"nfkc": True},
        {"more": [("a▁b", -1.0, proto.NORMAL)]},
    ],
    ids=str,
)
@pytest.mark.parametrize("part_chars", [2, tokenization.PART_CHARS])
def test_parity_across_model_configurations(
    algorithm, options, part_chars, monkeypatch
):
    monkeypatch.setattr(tokenization, "PART_CHARS", part_chars)
    assert_parity(build_model_proto(algorithm, **options), random_texts(1_500))


@pytest.mark.parametrize("part_chars", [1, tokenization.PART_CHARS])
def test_splitting_text_without_spaces_preserves_token_ids(
    original, part_chars, monkeypatch
):
    monkeypatch.setattr(tokenization, "PART_CHARS", part_chars)
    rng = random.Random(9)
    model_proto = original.serialized_model_proto()
    alphabets = (
        "中文的一是了。😀",
        "abcdefABCDEF0123+/",
        ["the\n", "ab\r\n", "=" * 9, "<s>"],
    )
    texts = ["".join(rng.choices(alphabet, k=5_000)) for alphabet in alphabets]
    model = PieceModel.parse(model_proto)
    assert all(
        len(part) < 500 for text in texts for part in model.parts(text, part_chars)
    )

    texts += [f"{texts[0]}  {texts[1]} ", " " * 700 + "x", "a" * 700]
    encoded = assert_parity(model_proto, texts).encode(
        pa.array([text.encode() for text in texts])
    )
    assert all(encoded.field("round_trip").to_pylist())


def test_round_trip_failure_in_one_part_flags_whole_text(original):
    texts = pa.array(
        [f"{'中' * 900}{middle}{'文' * 900}".encode() for middle in ("▁", "。")]
    )
    encoded = Codec(original.serialized_model_proto()).encode(texts)
    assert encoded.field("round_trip").to_pylist() == [False, True]


def test_user_defined_piece_is_supported_for_unigram_and_rejected_for_bpe():
    user_pieces = [("[sep]", 0.0, proto.USER_DEFINED)]
    assert_parity(
        build_model_proto(proto.UNIGRAM, more=user_pieces), random_texts(1_500)
    )
    with pytest.raises(ValueError, match="unmergeable"):
        PieceModel.parse(build_model_proto(proto.BPE, more=user_pieces))


def test_parity_mismatch_is_reported(monkeypatch):
    mismatched_tokenizer = PieceModel.parse(
        build_model_proto(proto.BPE, prefix=False)
    ).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda model: mismatched_tokenizer)
    encoded = Codec(build_model_proto(proto.BPE)).encode(pa.array([b"a b", b""]))
    assert encoded.field("parity").to_pylist() == [False, True]


@pytest.mark.parametrize(
    "content",
    [b"", b"{}", build_model_proto(proto.BPE)[:-3], build_model_proto(4)],
    ids=len,
)
def test_invalid_model_is_rejected_before_any_task_runs(spark, tmp_path, content):
    (model_file := Path(tmp_path, "wrong.model")).write_bytes(content)
    with pytest.raises(ValueError, match="model"):
        with_token_ids(documents(spark, []), str(model_file))


def test_edge_case_rows_round_trip_through_token_ids(spark, original):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "x" * 50_000]),
        *[(None, prose(0, 100_000))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "token_ids")
    encoded = with_token_ids(docs, default_model_file()).drop("text")
    decoded = with_text(encoded, default_model_file()).collect()
    assert_columns_preserved(decoded)
    assert Counter((row.doc_id, row.text) for row in decoded) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    for row in decoded:
        assert row.token_ids == original.encode(row.text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.parity and row.round_trip


def test_edge_case_token_ids_decode_without_error(spark, original):
    word_id = original.piece_to_id("▁the")
    byte_id = original.piece_to_id("<0xE2>")
    sequences = [
        None,
        [],
        [1, word_id, 2],
        [None, -1, word_id, 10**5, 10**12],
        [byte_id],
        [word_id, 0],
    ]
    df = table(spark, zip(sequences), "token_ids array<bigint>")
    decoded = with_text(df, default_model_file()).collect()
    assert [row.text for row in decoded] == [None, "", "the", "the", "�", "the ⁇ "]


def test_empty_input_produces_no_rows(spark):
    assert with_token_ids(documents(spark, []), default_model_file()).collect() == []


def test_query_matches_sentencepiece_on_full_texts(spark, sample, original):
    texts = dict(DOCUMENTS.read(spark, sample).select("doc_id", "text").collect())
    encoded = (
        token_ids(spark, sample)
        .where("parity AND round_trip")
        .select("doc_id", "token_ids")
    )
    assert dict(encoded.collect()) == {
        key: original.encode(text) for key, text in texts.items()
    }
