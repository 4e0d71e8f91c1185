"""Store token ids in seekable Zstandard files, so readers decompress only the documents they request.

Files follow the Zstandard seekable format, so ``zstd -d`` decompresses one to raw little-endian ids. Layout::

    data frames: one independent frame per document
    document index (skippable frame): bytes per token id, then each document's doc_id and a not-null flag
    seek table (skippable frame): each frame's compressed size, uncompressed size and checksum, then a footer

An output folder contains the token files and a Parquet ``manifest`` listing them. Readers rely on the manifest,
which Spark commits, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from lakeward.llm.arrays import lengths_to_offsets, list_array, slices_by_size
from lakeward.llm.files import new_file, open_file
from lakeward.llm.tasks import Columns, map_batches, text_slices
from lakeward.llm.word_cache import WordCache
from lakeward.llm.words import as_strings, binary_array, split_words
from lakeward.operators.ordering import with_ordered_window_columns
from lakeward.session import absolute_path, materialize, path_exists, shuffle_partitions

FILE_BYTES = 256 << 20

# Magic numbers and layouts of the seekable format; the document index is an ordinary skippable frame.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FRAME_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("original", "<u4"), ("checksum", "<u4")])
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "?")])

_MANIFEST = (
    "file_no long, name string, n_docs long, n_tokens long, first_id long, last_id long"
)
_DOCUMENTS_PER_FILE = 1 << 18
_WORDS_PER_CALL = 1000
_SLICE_BYTES, _READ_BYTES = 6 << 20, 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    by_word: bool = False,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, and write documents in ascending ``doc_id`` order.

    Returns the manifest; raises ``FileExistsError`` if ``folder`` already has one. Null text is treated as empty
    and produces only the EOS token. Null ids sort first, rows with duplicate ids are all written, ordered by text,
    and other columns are ignored. Empty input produces no token files.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same ids if the
    tokenizer splits on whitespace and discards it. It must be disabled for any other, such as byte-level BPE.
    """
    spark = docs.sparkSession
    folder = absolute_path(spark, folder)
    if path_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_path).read_bytes())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        documents = _encode_documents(batches, vocabulary.value, eos_id, by_word)
        for file_no, first_doc in zip(
            count(TaskContext.get().partitionId() << 24), documents
        ):
            name = f"tokens-{file_no:012x}-{uuid.uuid4().hex[:12]}.zst"
            with new_file(f"{folder}/{name}") as file:
                stats = _write_frames(
                    file,
                    chain([first_doc], documents),
                    first_doc[1].itemsize,
                    file_bytes,
                )
            yield {
                column: [value]
                for column, value in {"file_no": file_no, "name": name, **stats}.items()
            }

    input_df = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sorted_df = input_df.repartitionByRange(
        shuffle_partitions(spark), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    file_stats = materialize(map_batches(sorted_df, write_partition, _MANIFEST))
    manifest = with_ordered_window_columns(
        file_stats, [], ["file_no"], sums={"end": "n_tokens"}
    )
    manifest.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` is binary: little-endian unsigned 32-bit integers. If ``doc_ids`` is given, files are pruned by id range
    and only the matching frames are read; unknown ids are ignored. A corrupt frame fails the job.
    """
    folder = absolute_path(spark, folder)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                with open_file(f"{folder}/{entry['name']}") as file:
                    yield from _read_documents(
                        TokenFile(file), entry["start"], requested_ids
                    )

    manifest = _read_manifest(spark, folder).repartition(shuffle_partitions(spark))
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. Initialization reads only the document index and seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_pos = file.size() - FOOTER.size
        n_frames, flags, magic = (
            FOOTER.unpack(file.read_at(FOOTER.size, footer_pos))
            if footer_pos >= 0
            else (0, 0, 0)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise ValueError("the file doesn't end in a seek table with checksums")
        table_bytes = n_frames * SEEK_ENTRY.itemsize
        self._frames = np.frombuffer(
            file.read_at(table_bytes, footer_pos - table_bytes), SEEK_ENTRY
        )
        self._offsets = lengths_to_offsets(self._frames["stored"]).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

        index = self._decompressor.decompress(
            self._stored(n_frames - 1)[FRAME_HEADER.size :]
        )
        self._id_bytes = index[0]
        self.documents = np.frombuffer(index, INDEX_ENTRY, offset=1)
        self.lengths = (self._frames["original"][:-1] // self._id_bytes).astype(
            np.int64
        )

    def ids(self, position: int) -> np.ndarray:
        """Return the token ids of the document at ``position``. Raises ``ValueError`` if its frame is corrupt."""
        try:
            content = self._decompressor.decompress(self._stored(position))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {position} is damaged: {error}") from error
        if _checksum(content) != self._frames["checksum"][position]:
            raise ValueError(f"frame {position} is damaged: wrong checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _stored(self, position: int) -> bytes:
        start, end = self._offsets[position : position + 2]
        return self._file.read_at(end - start, start)


class _TokenEncoder:
    """Tokenizer wrapper with padding and truncation disabled."""

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache = WordCache(self._encode_words)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in as_strings(texts)
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    def by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        segments = binary_array(
            words.data,
            np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
        )
        return self._cache.encode(
            segments.take(np.arange(0, len(segments), 2)), words.bounds
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        return list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: bytes) -> _TokenEncoder:
    """Return the worker process's cached encoder, so its word cache is reused across tasks."""
    return _TokenEncoder(vocabulary)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, eos_id: int, by_word: bool
) -> Iterator[tuple]:
    """Yield ``(doc_id, token_ids)`` for each document, using 16-bit token ids if the whole vocabulary fits."""
    for batch in batches:
        encoder = _get_encoder(vocabulary)
        id_dtype = "<u2" if max(encoder.largest_id, eos_id) < 1 << 16 else "<u4"
        for rows in text_slices(batch["text"], _SLICE_BYTES):
            encoded = (encoder.by_word if by_word else encoder.whole)(
                batch["text"][rows]
            )
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
            )
            spans = pairwise((offsets + np.arange(len(offsets))).tolist())
            yield from zip(
                batch["doc_id"][rows].to_pylist(),
                (ids[start:end] for start, end in spans),
            )


def _write_frames(
    file: pa.NativeFile, documents: Iterator[tuple], id_bytes: int, target_bytes: int
) -> dict:
    """Write documents until the file is full, append the index and seek table, and return stats for the manifest."""
    compressor = zstandard.ZstdCompressor()
    seek_entries = []
    doc_ids = []
    n_tokens = 0
    bytes_written = 0
    for doc_id, ids in documents:
        content = ids.tobytes()
        compressed_size = file.write(compressor.compress(content))
        seek_entries.append((compressed_size, len(content), _checksum(content)))
        doc_ids.append(doc_id)
        n_tokens = n_tokens + len(ids)
        bytes_written = bytes_written + compressed_size
        if bytes_written >= target_bytes or len(seek_entries) == _DOCUMENTS_PER_FILE:
            break

    index = np.array(
        [(doc_id or 0, doc_id is not None) for doc_id in doc_ids], INDEX_ENTRY
    )
    compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(
        bytes([id_bytes]) + index.tobytes()
    )
    seek_entries.append(
        (
            file.write(_build_skippable_frame(INDEX_MAGIC, compressed_index)),
            0,
            _checksum(b""),
        )
    )
    footer = FOOTER.pack(len(seek_entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    file.write(
        _build_skippable_frame(
            SEEK_TABLE_MAGIC, np.array(seek_entries, SEEK_ENTRY).tobytes() + footer
        )
    )
    first_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    return {
        "n_docs": len(doc_ids),
        "n_tokens": n_tokens,
        "first_id": first_id,
        "last_id": doc_ids[-1],
    }


def _read_documents(
    file: TokenFile, token_offset: int, requested_ids: np.ndarray | None
) -> Iterator[Columns]:
    doc_ids = file.documents["doc_id"]
    has_id = file.documents["has_id"]
    starts = token_offset + lengths_to_offsets(file.lengths)
    positions = (
        np.arange(len(doc_ids))
        if requested_ids is None
        else np.flatnonzero(has_id & np.isin(doc_ids, requested_ids))
    )
    for batch_slice in slices_by_size(4 * file.lengths[positions], _READ_BYTES):
        rows = positions[batch_slice]
        yield {
            "doc_id": pa.array(doc_ids[rows], mask=~has_id[rows]),
            "start": starts[rows],
            "n_tokens": file.lengths[rows],
            "ids": [file.ids(row).astype("<u4").tobytes() for row in rows.tolist()],
        }


def _may_contain_ids(entry: dict, sorted_ids: np.ndarray) -> bool:
    min_id = entry["first_id"]
    max_id = entry["last_id"]
    return min_id is not None and sorted_ids.searchsorted(
        min_id, "left"
    ) < sorted_ids.searchsorted(max_id, "right")


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST}, start long").parquet(f"{folder}/manifest")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return FRAME_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
