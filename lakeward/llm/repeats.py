"""Exact substring deduplication: remove long repeated passages using the suffix index.

The index identifies anchors that share a prefix with another anchor. Only the text segments around those anchors
are shuffled and compared to determine exactly which windows repeat. Segments with the same anchor prefix are
processed in one task. Skewed groups that are too large for one task fall back to counting individual windows,
which distributes the work across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    md5,
    pmod,
    sequence,
    size,
    substring,
    unhex,
)
from pyspark.sql.types import StructType

from lakeward.llm.arrays import (
    lengths_to_offsets,
    list_array,
    merge_spans,
    segment_sums,
)
from lakeward.llm.suffix_arrays import find_repeated_windows
from lakeward.llm.suffix_index import (
    MATCH_BYTES,
    LOCATION_SCHEMA,
    Batch,
    SuffixIndex,
    read_chunk,
)
from lakeward.llm.tasks import Columns, map_groups, numbers
from lakeward.llm.words import as_bytes, binary_array, concat_texts
from lakeward.operators.joins import skew_join, union_all
from lakeward.session import materialize, scratch_path, shuffle_partitions

BATCHES = 4
MAX_GROUP = 8192
BUCKETS_PER_TASK = 4
PASSAGE_WORDS = 51
# PASSAGE_WORDS words are shorter than this only if they average under three bytes each, as in a table of digits.
PASSAGE_MATCH_BYTES = 200

# A vote of 1 marks a chunk's windows in ``[first, end)`` as repeated; a vote of -1 cancels that mark.
_VOTE_SCHEMA = "chunk long, first int, end int, vote int"
_CUT_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)


@dataclass(frozen=True)
class MinLength:
    """Minimum length for removing a repeated span: either ``n_bytes`` bytes or ``n_words`` whole words."""

    n_bytes: int
    n_words: int

    def reached_by(self, text: bytes, start: int, end: int) -> bool:
        if end - start >= self.n_bytes:
            return True
        partial_words = sum(
            pos > 0 and len(text[pos - 1 : pos + 1].strip()) == 2
            for pos in (start, end)
        )
        return len(text[start:end].split()) - partial_words >= self.n_words


LONG_PASSAGE = MinLength(MATCH_BYTES, PASSAGE_WORDS)


def remove_repeats(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    *,
    batches: int = BATCHES,
    whole_characters: bool = False,
    min_length: MinLength | None = None,
) -> DataFrame:
    """Index ``docs`` in ``batches`` batches and remove every substring that occurs at more than one position.

    Substrings are ``match_bytes`` bytes of UTF-8, never cross text boundaries, and are matched against the original
    input. All occurrences are removed, including the first, those within one text and those that overlap, so
    duplicate rows all end up empty. A null text counts as zero bytes, and empty input returns an empty result.
    See ``remove_batch_repeats`` for the output schema and the remaining options.
    """
    index = SuffixIndex(docs.sparkSession, scratch_path(docs.sparkSession), match_bytes)
    return remove_batch_repeats(
        index,
        index.add(docs, batches),
        whole_characters=whole_characters,
        min_length=min_length,
    )


def deduplicate_substrings(
    docs: DataFrame, match_bytes: int = MATCH_BYTES, min_length: MinLength | None = None
) -> DataFrame:
    """Apply ``remove_repeats`` to ``text`` on character boundaries, preserving all other columns of ``docs``.

    Rows left with only whitespace after a removal are dropped. Rows with nothing removed are returned unchanged.
    """
    deduped_df = remove_repeats(
        docs, match_bytes, whole_characters=True, min_length=min_length
    )
    text = col("kept").cast("string")
    retained_df = deduped_df.filter((size("spans") == 0) | text.rlike(r"\S"))
    return retained_df.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def deduplicate_long_passages(docs: DataFrame) -> DataFrame:
    """Run ``deduplicate_substrings`` for passages of more than 50 words or at least 400 bytes.

    Fifty words of prose take only about 300 bytes, so 200-byte substrings are matched and the resulting spans are
    filtered by length. Shorter spans, such as a license line or a quotation, are kept.
    """
    return deduplicate_substrings(docs, PASSAGE_MATCH_BYTES, LONG_PASSAGE)


def remove_batch_repeats(
    index: SuffixIndex,
    batch: Batch,
    *,
    whole_characters: bool = False,
    min_length: MinLength | None = None,
    max_group: int = MAX_GROUP,
) -> DataFrame:
    """Remove substrings from a batch that repeat within the batch or occur in previously indexed text.

    Each output row has ``document`` (the input columns, nested in a struct to avoid name collisions, with ``text``
    set to null), ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` byte offsets) and the ``kept``
    bytes (null for a null text). ``whole_characters`` expands spans to character boundaries. Maximal spans shorter
    than ``min_length``, if given, are neither removed nor reported.
    """
    folder, width = index.folder, index.match_bytes

    def deduplicate_chunk(chunk_id: int, votes: pa.Table) -> Columns:
        documents = read_chunk(folder, chunk_id)
        texts = documents["text"].combine_chunks()
        spans = _removed_spans(votes, width)
        return {
            "document": documents["document"],
            **_remove_spans_from_texts(texts, *spans, whole_characters, min_length),
        }

    placeholder_votes_df = batch.chunks.withColumns(
        {name: lit(0) for name in ("first", "end", "vote")}
    )
    votes_df = (
        _compute_votes(index, batch.matches, max_group)
        .join(batch.chunks, "chunk", "left_semi")
        .unionByName(placeholder_votes_df)
    )
    schema = StructType(
        [
            *StructType().add("document", batch.columns),
            *StructType.fromDDL(_CUT_RESULT_SCHEMA),
        ]
    )
    return map_groups(votes_df, "chunk", deduplicate_chunk, schema)


def _compute_votes(
    index: SuffixIndex, matches_df: DataFrame, max_group: int
) -> DataFrame:
    group_sizes_df = matches_df.groupBy("group").agg(count("*").alias("size"))
    hot_keys_df = materialize(
        group_sizes_df.filter(col("size") > max_group).select("group")
    )
    non_skewed_df = skew_join(
        matches_df, hot_keys_df, "group", "left_anti", spread="start"
    )
    n_buckets = max(
        matches_df.count() // max_group,
        BUCKETS_PER_TASK * shuffle_partitions(matches_df.sparkSession),
    )
    vote_dfs = [
        _compare_groups(
            _with_anchor_text(index, non_skewed_df), index.match_bytes, n_buckets
        )
    ]
    if not hot_keys_df.isEmpty():
        skewed_df = skew_join(
            matches_df, hot_keys_df, "group", "left_semi", spread="start"
        )
        vote_dfs.append(
            _count_windows(
                skewed_df, _with_anchor_text(index, skewed_df), index.match_bytes
            )
        )
    return union_all(
        [*vote_dfs, _vote_for_all_windows(matches_df.filter("copies > 1"))]
    )


def _with_anchor_text(index: SuffixIndex, anchors_df: DataFrame) -> DataFrame:
    """Deduplicate anchors and add each anchor's text segment as the ``stretch`` column."""
    folder, width = index.folder, index.match_bytes

    def load_segments(chunk_id: int, anchors: pa.Table) -> Columns:
        data, _ = concat_texts(read_chunk(folder, chunk_id)["text"].combine_chunks())
        anchors = anchors.take(
            np.unique(anchors["start"].to_numpy(), return_index=True)[1]
        )
        starts, window_counts = numbers(anchors, "start", "windows")
        segments = [
            data[start:end]
            for start, end in zip(
                starts.tolist(), (starts + window_counts + width - 1).tolist()
            )
        ]
        return anchors.append_column("stretch", pa.array(segments, pa.binary()))

    return map_groups(
        anchors_df,
        "chunk",
        load_segments,
        f"group long, {LOCATION_SCHEMA}, stretch binary",
    )


def _compare_groups(segments_df: DataFrame, width: int, n_buckets: int) -> DataFrame:
    def compare_segments(_: int, segments: pa.Table) -> Columns:
        chunk_ids, starts, leads = numbers(segments, "chunk", "start", "lead")
        indices, first, end = find_repeated_windows(
            *concat_texts(segments["stretch"].combine_chunks()), leads, width
        )
        locations = {
            "chunk": chunk_ids[indices],
            "first": starts[indices] + first,
            "end": starts[indices] + end,
        }
        return locations | {"vote": np.ones_like(indices)}

    bucketed_df = segments_df.withColumn("bucket", pmod("group", lit(n_buckets)))
    return map_groups(
        bucketed_df.select("bucket", "chunk", "start", "lead", "stretch"),
        "bucket",
        compare_segments,
        _VOTE_SCHEMA,
    )


def _count_windows(
    anchors_df: DataFrame, segments_df: DataFrame, width: int
) -> DataFrame:
    """Emit a vote of 1 for all anchor windows and a vote of -1 for those with a unique 128-bit digest.

    Identical segments are aggregated first, so each distinct segment is exploded and hashed only once.
    """
    agg_exprs = [
        F.sum("copies").alias("copies"),
        F.min("chunk").alias("chunk"),
        F.min("start").alias("start"),
    ]
    distinct_df = segments_df.groupBy("stretch", "windows").agg(*agg_exprs)
    windows_df = distinct_df.withColumn(
        "offset", explode(sequence(lit(0), col("windows") - 1))
    )
    digest = unhex(md5(substring("stretch", col("offset") + 1, width))).alias("digest")
    counts_df = (
        windows_df.withColumn("start", col("start") + col("offset"))
        .groupBy(digest)
        .agg(*agg_exprs)
    )
    unique_windows_df = counts_df.filter("copies = 1").selectExpr(
        "chunk", "start AS first", "start + 1 AS end", "-1 AS vote"
    )
    return _vote_for_all_windows(anchors_df.distinct()).unionByName(unique_windows_df)


def _vote_for_all_windows(anchors_df: DataFrame) -> DataFrame:
    return anchors_df.selectExpr(
        "chunk", "start AS first", "start + copies * windows AS end", "1 AS vote"
    )


def _removed_spans(votes: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte span of each run of repeated windows. Spans may overlap but never cross text boundaries."""
    first, end, vote = numbers(votes, "first", "end", "vote")
    edges, edge_indices = np.unique(np.concatenate([first, end]), return_inverse=True)
    repeated_mask = (
        np.cumsum(np.bincount(edge_indices, np.concatenate([vote, -vote])))[:-1] > 0
    )
    starts, ends = merge_spans(edges[:-1][repeated_mask], edges[1:][repeated_mask])
    return starts.astype(np.int64), ends.astype(np.int64) + width - 1


def _remove_spans_from_texts(
    texts: pa.Array,
    starts: np.ndarray,
    ends: np.ndarray,
    whole_characters: bool,
    min_length: MinLength | None,
) -> Columns:
    data, offsets = concat_texts(texts)
    rows = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.frombuffer(data + b" ", np.uint8) & 0xC0 == 0x80
        for _ in range(3):
            starts, ends = (
                starts - is_continuation_byte[starts],
                ends + is_continuation_byte[ends],
            )
        starts, ends = np.maximum(starts, offsets[rows]), np.minimum(
            ends, offsets[rows + 1]
        )
    # Shift by the row index to leave a gap between texts, so spans from different texts never merge.
    starts, ends = merge_spans(starts + rows, ends + rows)
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    rows = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    starts, ends = starts - rows, ends - rows
    if min_length:
        text_bytes = as_bytes(texts)
        row_spans = zip(rows, starts - offsets[rows], ends - offsets[rows])
        is_long_enough = np.array(
            [
                min_length.reached_by(text_bytes[row], start, end)
                for row, start, end in row_spans
            ],
            bool,
        )
        starts, ends, rows = (
            starts[is_long_enough],
            ends[is_long_enough],
            rows[is_long_enough],
        )
        span_offsets = lengths_to_offsets(is_long_enough)[span_offsets]

    kept_bytes = b"".join(
        data[start:end]
        for start, end in zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
    )
    kept_offsets = offsets - lengths_to_offsets(
        segment_sums(ends - starts, span_offsets)
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "spans": list_array(spans, span_offsets),
        "kept": pc.if_else(
            texts.is_valid(), binary_array(kept_bytes, kept_offsets), None
        ),
    }
