"""Test that shared-prefix encoding produces the same ids as SentencePiece and that decoding restores the text."""

from __future__ import annotations

import random
import struct
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lakeward.llm.corpus import PIECE_MODEL, tokenizer_path
from lakeward.llm.pieces import SPACE_MARKER, PieceCodec, decode_pieces, encode_pieces
from lakeward.llm.queries import sentencepiece_round_trip
from lakeward.llm.word_cache import WordCache
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose

fast_settings = settings(max_examples=150, deadline=None, database=None)


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Build a synthetic unigram model without byte pieces, serialized field by field as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )


@pytest.fixture(scope="module")
def model_path() -> str:
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path) -> PieceCodec:
    return PieceCodec(Path(model_path).read_bytes())


def test_corpus_encoding_matches_sentencepiece(spark, corpus, corpus_texts, library):
    rows = collect_sorted(sentencepiece_round_trip(spark, corpus))
    assert [row["piece_ids"] for row in rows] == library.encode(
        list(corpus_texts.values())
    )
    assert all(
        row["round_trip"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_edge_case_texts_round_trip(spark, model_path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 100_000),
        "ab" * 30_000,
        " " * 1000,
        "<s></s><0x41>",
    ]
    encoded_df = encode_pieces(documents(spark, texts), model_path)
    assert [row["piece_ids"] for row in collect_sorted(encoded_df)] == library.encode(
        [text or "" for text in texts]
    )
    assert [
        row["text"] for row in collect_sorted(decode_pieces(encoded_df, model_path))
    ] == [text or "" for text in texts]


@fast_settings
@given(
    st.lists(
        st.text(f"aeinrst=-  \n\r\té{SPACE_MARKER}\U000f0000") | st.text(), max_size=4
    )
)
def test_arbitrary_text_encoding_matches_sentencepiece(codec, library, texts):
    encoded = codec.encode(texts)
    assert encoded.to_pylist() == [library.encode(text) for text in texts]
    assert list(codec.decode(encoded)) == [
        text.replace(SPACE_MARKER, " ") for text in texts
    ]


@fast_settings
@given(st.lists(st.text("abc ?", max_size=30), max_size=4), st.integers(0, 5))
def test_unigram_model_selects_best_segmentation(texts, seed):
    rng = random.Random(seed)
    pieces = [
        SPACE_MARKER,
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "bca",
        "aab",
        SPACE_MARKER + "a",
        SPACE_MARKER + "ab",
        SPACE_MARKER + "c",
    ]
    model = build_unigram_model(
        {piece: -rng.randrange(16, 160) / 16 for piece in pieces}
    )
    reference = SentencePieceProcessor(model_proto=model)
    unigram_codec = PieceCodec(model)
    encoded = unigram_codec.encode(texts)
    assert encoded.to_pylist() == [reference.encode(text) for text in texts]
    assert list(unigram_codec.decode(encoded)) == [
        reference.decode(ids) if ids else "" for ids in encoded.to_pylist()
    ]


def test_shared_prefix_is_scored_once():
    unigram_codec = PieceCodec(
        build_unigram_model({SPACE_MARKER: -1, "a": -1, "b": -1})
    )
    with mock.patch.object(
        unigram_codec, "_child", wraps=unigram_codec._child
    ) as child_spy:
        unigram_codec.encode(["aaab b aaaa aaab", "aa"])
    assert child_spy.call_count == len(
        {
            (SPACE_MARKER + word)[:n]
            for word in ("aaab", "b", "aaaa")
            for n in range(1, 6)
        }
    )


def test_full_cache_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array([[len(word)] for word in words], pa.list_(pa.int32())),
        limit=60,
    )
    for seed in range(20):
        batch = prose(seed, 10).split()
        assert cache.encode(
            pa.array(batch, pa.large_binary()), [0, 10]
        ).to_pylist() == [list(map(len, batch))]


def test_handles_lossy_round_trips_duplicates_null_ids_and_empty_tables(
    spark, model_path, library
):
    rows = collect_sorted(
        encode_pieces(
            documents(spark, [f"a{SPACE_MARKER}b", "a", "a"], [None, 1, 1]), model_path
        )
    )
    assert [(row["doc_id"], row["round_trip"]) for row in rows] == [
        (None, False),
        (1, True),
        (1, True),
    ]
    piece_id_lists = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None],
        [-1],
        [10**6],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(
            enumerate(piece_id_lists), "doc_id long, piece_ids array<int>"
        ),
        model_path,
    )
    assert [row["text"] for row in collect_sorted(decoded_df)] == [
        "",
        "",
        "hi",
        *[library.decode([0])] * 3,
        "�",
    ]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )
