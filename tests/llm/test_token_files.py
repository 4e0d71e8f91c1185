"""Tests for seekable token files: token IDs, ordering, file format and random access by document."""

from __future__ import annotations

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from lakeward.llm.corpus import WORD_TOKENIZER, tokenizer_path
from lakeward.llm.queries import token_file_round_trip
from lakeward.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import EDGE_CASE_TEXTS, documents, collect_sorted, prose


def expected_rows(
    doc_ids, texts, tokenizer_name: str = WORD_TOKENIZER, end_id: int = 1
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encoded = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, offset, ids in zip(doc_ids, offsets, encoded)
    ]


def collect_token_rows(spark, token_dir, doc_ids=None) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_sorted(
            read_token_files(spark, str(token_dir), doc_ids), "start"
        )
    ]


def test_corpus_round_trip_preserves_order(spark, corpus, corpus_texts):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(corpus_texts, corpus_texts.values())
    ]
    assert [
        tuple(row.values())
        for row in collect_sorted(token_file_round_trip(spark, corpus))
    ] == expected


@pytest.mark.parametrize(
    "name, by_word, end_id",
    [(WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_round_trips_edge_case_texts_null_ids_and_duplicate_rows(
    spark, tmp_path, name, by_word, end_id
):
    texts = [
        "no id",
        "a",
        "a",
        "b",
        *EDGE_CASE_TEXTS,
        "it 's<|endoftext|> x y \xa0 ΑΣ Σ",
        prose(0, 60_000),
    ]
    doc_ids = [None, -5, -5, -5, *range(len(texts) - 4)]
    docs = documents(spark, texts[::-1], doc_ids[::-1])
    manifest = write_token_files(
        docs,
        str(tmp_path),
        tokenizer_path(name),
        end_id,
        by_word=by_word,
        file_bytes=20,
    )
    assert manifest.count() > 8
    assert collect_token_rows(spark, tmp_path) == expected_rows(
        doc_ids, texts, name, end_id
    )


@pytest.fixture
def one_file(spark, tmp_path):
    """Return the token IDs and file bytes for three documents that share an ID and therefore a file."""
    texts = sorted(prose(seed, 200) for seed in range(3))
    write_token_files(
        documents(spark, texts, [7] * 3),
        str(tmp_path),
        tokenizer_path(WORD_TOKENIZER),
        1,
    )
    [path] = tmp_path.glob("*.zst")
    return [
        np.frombuffer(row[3], "<u4").astype("<u2")
        for row in expected_rows([7] * 3, texts)
    ], path.read_bytes()


def test_file_follows_zstd_seekable_format(one_file):
    encoded, content = one_file
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(io.BytesIO(content), read_across_frames=True)
        .read()
    )
    assert decompressed == b"".join(ids.tobytes() for ids in encoded)
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    seek_table_offset = len(content) - 9 - 4 * 12 - 8
    assert struct.unpack_from("<II", content, seek_table_offset) == (
        0x184D2A5E,
        4 * 12 + 9,
    )
    entries = list(struct.iter_unpack("<III", content[seek_table_offset + 8 : -9]))
    assert (
        sum(compressed_size for compressed_size, _, _ in entries) == seek_table_offset
    )
    sizes_and_checksums = [
        (ids.nbytes, xxhash.xxh64_intdigest(ids.tobytes()) & 0xFFFFFFFF)
        for ids in encoded
    ]
    assert [entry[1:] for entry in entries[:3]] == sizes_and_checksums


def test_corruption_is_isolated_to_affected_frame(one_file):
    encoded, content = one_file
    # Simulate corruption by flipping one bit in the first frame.
    token_file = TokenFile(
        pa.BufferReader(content[:200] + bytes([content[200] ^ 1]) + content[201:])
    )
    assert token_file.ids(2).tolist() == encoded[2].tolist()
    with pytest.raises(ValueError, match="frame 0 is damaged"):
        token_file.ids(0)
    with pytest.raises(ValueError, match="seek table"):
        TokenFile(pa.BufferReader(content[:-1]))


def test_opens_only_files_containing_requested_documents(spark, tmp_path):
    texts = [prose(seed, 30) for seed in range(40)]
    manifest = write_token_files(
        documents(spark, texts), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 1
    )
    for entry in manifest.filter("NOT (17 BETWEEN first_id AND last_id)").collect():
        (tmp_path / entry.name).write_bytes(b"")
    assert collect_token_rows(spark, tmp_path, [17, 17, 999]) == [
        expected_rows(range(40), texts)[17]
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, texts), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 1
        )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER), 1
        ).collect()
        == []
    )
    assert collect_token_rows(spark, tmp_path) == []
