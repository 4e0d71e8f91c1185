"""Tests for dictionary-compressed WARC files: file format, revisit records and round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import lit

from lakeward.llm.corpus import read_table
from lakeward.llm.expected import PAGE_REVISITS
from lakeward.llm.queries import warc_round_trip
from lakeward.llm.warc import (
    SAMPLE_RECORDS,
    _train_dictionary,
    read_archives,
    read_record,
    write_archives,
)
from tests.helpers import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    collect_sorted,
    prose,
)


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        {name: lit("own") for name in ("payload", "content", "original", "n")}
    )


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trips_corpus_pages(spark, corpus):
    pages_df = read_table(spark, corpus, "pages")
    records = warc_round_trip(spark, corpus)
    assert_agrees_with_sql(records, PAGE_REVISITS, pages=pages_df)
    digests = [
        (page_id, digest(html)) for page_id, html in values(pages_df, "page_id", "html")
    ]
    assert values(records, "page_id", "payload_digest") == digests


def test_round_trips_edge_case_pages_across_multiple_files(
    spark, tmp_path, no_broadcast
):
    # Synthetic data: one payload resembles a WARC record, and a third of the pages share a payload.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        prose(0, 300_000),
        *["hot", "a", "b"] * 400,
    ]
    pages_df = pages(
        spark, [(-i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    )
    manifest = write_archives(pages_df, str(tmp_path), file_bytes=20_000)
    records = read_archives(spark, str(tmp_path))
    assert sum(values(manifest, "n_records")) == len(htmls) and manifest.count() > 8
    assert_agrees_with_sql(
        records, PAGE_REVISITS, pages=pages_df.select("page_id", "html")
    )
    for html, record in zip(reversed(htmls), collect_sorted(records, "page_id")):
        assert record["payload_digest"] == digest(html)
        assert record["payload"] == (
            (html or "").encode() if record["record_type"] == "response" else None
        )


def test_small_payloads_tied_ids_and_null_ids_produce_response_records(spark, tmp_path):
    rows = [
        (None, None, "long one"),
        (1, "a\r\nb: é", "long one"),
        (1, "a\r\nb: é", "long one"),
        (2, "", "long one"),
    ]
    write_archives(
        pages(spark, [*rows, (3, "u", "short"), (4, "u", "short")]),
        str(tmp_path),
        min_revisit_bytes=8,
    )
    assert values(
        read_archives(spark, str(tmp_path)),
        "page_id",
        "url",
        "record_type",
        "refers_to",
    ) == [
        (None, "about:blank", "response", None),
        *[(1, "a%0D%0Ab:%20%C3%A9", "response", None)] * 2,
        (2, "about:blank", "revisit", 1),
        (3, "u", "response", None),
        (4, "u", "response", None),
    ]


def test_file_contains_dictionary_followed_by_one_frame_per_record(
    spark, corpus, tmp_path
):
    pages_df = read_table(spark, corpus, "pages")
    duplicate_df = pages_df.filter("page_id = 0").withColumn("page_id", lit(10**9))
    write_archives(
        pages_df.union(duplicate_df).coalesce(1),
        str(tmp_path),
        captured_at=datetime(2024, 2, 29, tzinfo=UTC),
    )
    [path] = tmp_path.glob("*.warc.zst")
    content = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and content[8:12] == bytes.fromhex("37a430ec")

    record_offsets = sorted(
        values(read_archives(spark, str(tmp_path)), "offset", "page_id")
    )
    records = {
        page_id: read_record(str(path), offset) for offset, page_id in record_offsets
    }
    decompressor = zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    assert decompressor.stream_reader(
        io.BytesIO(content), read_across_frames=True
    ).read() == b"".join(records.values())
    assert len(content) - dict_size < 0.8 * sum(
        len(zstandard.compress(record)) for record in records.values()
    )
    assert (
        records[0].startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"2024-02-29T00:00:00Z" in records[0]
    )
    assert (
        re.search(rb"WARC-Refers-To: (\S+)", records[10**9])[1]
        == re.search(rb"Record-ID: (\S+)", records[0])[1]
    )


def test_read_fails_on_truncated_file_and_ignores_orphan_file(spark, tmp_path):
    write_archives(pages(spark, [(1, "u", None)]), str(tmp_path))
    [path] = tmp_path.glob("*.warc.zst")
    (tmp_path / "pages-of-a-lost-task.warc.zst").write_bytes(path.read_bytes())
    assert values(read_archives(spark, str(tmp_path)), "page_id") == [1]
    path.write_bytes(path.read_bytes()[:-3])
    with pytest.raises(Exception, match="ends inside the record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []


def test_dictionary_training_is_deterministic(spark):
    pages_df = spark.range(3 * SAMPLE_RECORDS).selectExpr(
        "id AS page_id",
        "'http://example.org/' || id AS url",
        "binary(md5(string(id))) AS payload",
    )
    assert (
        len({_train_dictionary(pages_df, "2024-01-01T00:00:00Z") for _ in range(2)})
        == 1
    )
