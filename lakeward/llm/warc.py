"""Read and write pages as dictionary-compressed WARC 1.1 archives.

Files follow the IIPC's "Zstandard compression for WARC files": a skippable frame containing the dictionary,
followed by one frame per record. This allows random access to any record by offset, while the markup and
headers shared between records are stored only once per file.

An output folder contains the archives and a Parquet ``manifest`` listing them. Readers rely on the manifest,
which Spark commits, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    substring,
    unhex,
)

from lakeward.llm.files import new_file, open_file
from lakeward.llm.tasks import Columns, map_batches, text_slices
from lakeward.operators.joins import skew_join
from lakeward.session import absolute_path, materialize, shuffle_partitions

FILE_BYTES = 256 << 20
DICTIONARY_BYTES = 110 << 10
# Dictionary training limits on record count and bytes per payload: 32 MB at most.
SAMPLE_RECORDS = 2000
SAMPLE_PAYLOAD_BYTES = 16 << 10

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER = struct.Struct("<II")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary, file string, offset long"""
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES, _BATCH_BYTES = 1 << 15, 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest of the new files.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the smallest id is written as a ``response`` and the rest as ``revisit`` records
    that refer to it. Rows tied for the smallest id and rows with a null id are all responses. A null URL becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. Other columns are ignored, and
    empty input produces no archives. ``captured_at`` sets the record timestamp and defaults to the current time.
    ``folder`` must not already contain a manifest.
    """
    spark = pages.sparkSession
    folder = absolute_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    dictionary = _train_dictionary(input_df, date)
    header = FRAME_HEADER.pack(DICTIONARY_MAGIC, len(dictionary))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor(
            dict_data=_as_dictionary(dictionary), write_checksum=True
        )
        chunks = (
            batch[rows] for batch in batches for rows in text_slices(batch["payload"])
        )
        frames = (
            compressor.compress(_build_page_record(page, date))
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for first_frame in frames:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            n_records = 0
            with new_file(f"{folder}/{name}") as file:
                bytes_written = file.write(header + dictionary)
                for frame in chain([first_frame], frames):
                    bytes_written, n_records = (
                        bytes_written + file.write(frame),
                        n_records + 1,
                    )
                    if bytes_written >= file_bytes:
                        break
            yield {"name": [name], "n_records": [n_records], "n_bytes": [bytes_written]}

    manifest = map_batches(
        _with_original_page(input_df, min_revisit_bytes),
        write_partition,
        "name string, n_records long, n_bytes long",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = True
) -> DataFrame:
    """Return one row per response or revisit record in ``folder``, streaming one file at a time.

    ``page_id``, ``url``, ``record_type``, ``refers_to`` (the page id of a revisit's response), ``payload_bytes``
    and ``payload_digest`` (base32 SHA-1) describe the page, including for revisits. ``payload`` is null for revisits,
    and for all records if ``payloads`` is false. ``file`` and ``offset`` locate the record for ``read_record``.
    A truncated file or a response with a digest mismatch fails the job.
    """
    folder = absolute_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pages, batch_bytes = [], 0
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            with open_file(f"{folder}/{name}") as file:
                for offset, record in _frames(file, _decompressor(file)):
                    page = _parse_page(record) | {"file": name, "offset": offset}
                    pages.append(page if payloads else page | {"payload": None})
                    if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                        yield _columns(pages)
                        pages, batch_bytes = [], 0
        if pages:
            yield _columns(pages)

    file_names = spark.read.schema("name string").parquet(f"{folder}/manifest")
    return map_batches(
        file_names.repartition(shuffle_partitions(spark)),
        read_partition,
        _RECORD_SCHEMA,
    )


def read_record(path: str, offset: int) -> bytes:
    """Read the full record at ``offset``, decoding only the file's dictionary and that record's frame."""
    with open_file(path) as file:
        decompressor = _decompressor(file)
        file.seek(offset)
        return next(_frames(file, decompressor))[1]


def _with_original_page(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: for duplicate payloads, the page with the smallest id that has the same payload.

    Payloads are compared by SHA-256, since SHA-1 has known collisions. The aggregation groups digests, not payloads.
    """
    hashed_df = df.withColumn("content", unhex(sha2("payload", 256)))
    eligible_df = hashed_df.filter(
        col("page_id").isNotNull() & (octet_length("payload") >= min_bytes)
    )
    first_page = F.min(F.struct("page_id", "url")).alias("original")
    groups = eligible_df.groupBy("content").agg(first_page, count("*").alias("n"))
    originals = materialize(groups.filter("n > 1").drop("n"))
    return skew_join(hashed_df, originals, "content", "left", spread="page_id").drop(
        "content"
    )


def _train_dictionary(df: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on a sample of page records. It affects file size only, not record content."""
    fraction = min(1.0, SAMPLE_RECORDS / max(df.count(), 1))
    truncated_cols = [
        substring(name, 1, SAMPLE_PAYLOAD_BYTES).alias(name)
        for name in ("url", "payload")
    ]
    sample = (
        df.sample(fraction=fraction, seed=0)
        .select("page_id", *truncated_cols)
        .limit(SAMPLE_RECORDS)
        .toArrow()
    )
    records = [_build_page_record(page, date) for page in sample.to_pylist()]
    if not records:
        return b""
    # Training fails with too few samples, so repeat the records of very small tables.
    records *= -(-16 // len(records))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, records, k=200, d=8, split_point=1.0
    ).as_bytes()


def _as_dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _build_page_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original = page.get("original")
    is_revisit = original is not None and page_id not in (None, original["page_id"])
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _build_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_page(record: bytes) -> dict:
    fields, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    is_response = fields["warc-type"] == "response"
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if is_response and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} doesn't match its digest"
        )
    return {
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": None if is_response else int(fields["refers-to-page-id"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _build_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by any task."""
    name = f"{_target_uri(page)} {date} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or NO_URL, safe=string.punctuation)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the dictionary frame at the start of the file."""
    magic, size = FRAME_HEADER.unpack(file.read(FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    return zstandard.ZstdDecompressor(dict_data=_as_dictionary(file.read(size)))


def _frames(
    file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each frame, starting at the current file position."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        decoder = decompressor.decompressobj()
        chunks = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at {offset}")
            chunks.append(decoder.decompress(buffer))
        buffer = decoder.unused_data
        yield offset, b"".join(chunks)


def _columns(pages: list[dict]) -> Columns:
    return {name: [page[name] for page in pages] for name in pages[0]}
