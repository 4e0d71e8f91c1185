"""An incremental suffix array index based on the logarithmic method (Bentley and Saxe, 1980).

Each new batch gets a sparse suffix array (see ``suffix_arrays``), which is merge-scanned against itself and every
existing level for suffixes that match to the index's depth. Levels of equal size are then merged, like carries in
a binary counter: after ``n`` batches there is one level for each set bit of ``n``, and no suffix has been
rewritten more than ``log2(n)`` times.

All levels are range-partitioned into shards on the same boundaries, so only the new batch is shuffled and one task
scans and merges one shard across all levels. Equal suffixes are salted with a hash of their location to avoid skew:
a passage shared by a third of the corpus is spread over a third of the shards. Texts are stored once, in chunks of
a few megabytes that tasks open by name, and are never shuffled. Directory layout::

    texts/<chunk>.arrow     the documents
    levels/<id>/<shard>     sorted suffixes: prefix and location
    state-<batches>.json    settings, shard boundaries and active levels

The state file is written last, so an interrupted insert leaves the index unchanged. Superseded levels stay on disk
because the library never deletes files.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, substring, xxhash64
from pyspark.sql.types import StructType

from lakeward.llm.arrays import has_equal_neighbour
from lakeward.llm.files import new_file, open_file, read_bytes, write_bytes
from lakeward.llm.suffix_arrays import ANCHOR_DTYPE, choose_anchors, heads
from lakeward.llm.tasks import Columns, map_batches, map_shards, text_slices
from lakeward.llm.words import binary_array, concat_texts, row_hashes
from lakeward.operators.joins import union_all
from lakeward.session import absolute_path, materialize, path_exists, shuffle_partitions

MATCH_BYTES = 400
MAX_DEPTH = 64
CHUNK_BYTES = 8 << 20
TEXT_BYTES_PER_SHARD = 32 << 20
# Shard boundaries are computed from a sample of at most MAX_SHARDS * SAMPLES_PER_SHARD suffixes.
MAX_SHARDS, SAMPLES_PER_SHARD = 200_000, 16

LOCATION_SCHEMA = "chunk long, start int, lead int, windows int, copies int"
_LOCATION_COLUMNS = ["chunk", *ANCHOR_DTYPE.names]
_SALT_BYTES = 2


@dataclass(frozen=True)
class Batch:
    """A batch of documents stored in the index.

    ``chunks`` holds the IDs of their files, and ``columns`` is the schema of their ``document`` struct. ``matches``
    lists the new and existing anchors that matched another anchor, with their location and prefix hash (``group``).
    """

    chunks: DataFrame
    columns: StructType
    matches: DataFrame


@dataclass(frozen=True)
class _IndexState:
    match_bytes: int
    cuts: list[str] | None = None
    levels: list[tuple[str, int]] = field(default_factory=list)


class SuffixIndex:
    """A suffix index stored in ``folder``, reopened if it already exists. Concurrent writers are not supported.

    Matches are at least ``match_bytes`` long. The shard count is fixed when the first texts long enough to match are
    added. It is derived from their size or from ``expected_bytes``, the expected final corpus size, if that is larger.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        match_bytes: int = MATCH_BYTES,
        expected_bytes: int = 0,
    ):
        if not 8 <= match_bytes <= 4096:
            raise ValueError("matches must be from 8 to 4096 bytes long")
        self._spark = spark
        self._expected_bytes = expected_bytes
        self.folder = absolute_path(spark, folder)
        self.match_bytes = match_bytes
        # Longer prefixes would make the arrays both denser and wider. Prefix length does not affect results.
        self._depth = min(MAX_DEPTH, max(match_bytes // 4, 8))
        n_committed = (
            next(n for n in count(1) if not path_exists(spark, self._state_path(n))) - 1
        )
        self._state = (
            _IndexState(**json.loads(read_bytes(self._state_path(n_committed))))
            if n_committed
            else _IndexState(match_bytes)
        )
        if self._state.match_bytes != match_bytes:
            raise ValueError(
                f"the index was built for matches of {self._state.match_bytes} bytes"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for _, size in self._state.levels]

    def add(self, docs: DataFrame, batches: int = 1) -> Batch:
        """Store ``docs`` with all their columns and index their ``text`` in ``batches`` equally sized batches."""
        nested_df = docs.select(struct("*").alias("document"))
        text = col("document.text").cast("string").alias("text")
        records_df = nested_df.select(
            col("document")
            .withField("text", lit(None).cast("string"))
            .alias("document"),
            text,
        )
        chunks_df = materialize(self._store(records_df, batches))
        indexable_df = chunks_df.filter(col("longest") >= self.match_bytes)
        if self._state.cuts is None:
            self._state = replace(self._state, cuts=self._choose_cuts(indexable_df))
        match_dfs = [
            self._spark.createDataFrame([], f"group long, {LOCATION_SCHEMA}").limit(0)
        ]
        if self._state.cuts is not None:
            match_dfs += [
                self._insert(indexable_df.filter(col("batch") == batch_id))
                for batch_id in range(batches)
            ]
        return Batch(
            chunks_df.select("chunk"),
            records_df.schema["document"].dataType,
            union_all(match_dfs),
        )

    def _store(self, records_df: DataFrame, batches: int) -> DataFrame:
        folder = self.folder

        def write_chunks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for record_batch in record_batches:
                for row_slice in text_slices(
                    record_batch["text"], batches * CHUNK_BYTES
                ):
                    for batch_id in range(
                        min(batches, row_slice.stop - row_slice.start)
                    ):
                        documents = record_batch.take(
                            np.arange(
                                row_slice.start + batch_id, row_slice.stop, batches
                            )
                        )
                        chunk_id = uuid.uuid4().int >> 65
                        _write_table(_chunk_path(folder, chunk_id), pa.table(documents))
                        sizes = (
                            pc.binary_length(documents["text"]).fill_null(0).to_numpy()
                        )
                        yield {
                            "chunk": [chunk_id],
                            "batch": [batch_id],
                            "n_bytes": [sizes.sum()],
                            "longest": [sizes.max()],
                        }

        return map_batches(
            records_df,
            write_chunks,
            "chunk long, batch int, n_bytes long, longest long",
        )

    def _choose_cuts(self, chunks_df: DataFrame) -> list[str] | None:
        """Return balanced shard boundaries, or None if there are no suffixes yet. Boundaries do not affect results."""
        n_chunks, n_bytes = chunks_df.agg(F.count("*"), F.sum("n_bytes")).first()
        if not n_chunks:
            return None
        n_shards = math.ceil(max(n_bytes, self._expected_bytes) / TEXT_BYTES_PER_SHARD)
        n_shards = min(max(n_shards, shuffle_partitions(self._spark)), MAX_SHARDS)
        n_sampled_chunks = max(min(n_chunks, n_shards // 4), 1)
        samples_per_chunk = n_shards * SAMPLES_PER_SHARD // n_sampled_chunks
        folder = self.folder
        width = self.match_bytes
        depth = self._depth

        def sample_keys(record_batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk_id in _iter_chunk_ids(record_batches):
                keys, _ = _compute_suffix_keys(folder, chunk_id, width, depth)
                yield {
                    "key": _as_binary(
                        np.random.default_rng(0).permutation(keys)[:samples_per_chunk]
                    )
                }

        sampled_chunks_df = (
            chunks_df.orderBy("chunk")
            .limit(n_sampled_chunks)
            .repartition(n_sampled_chunks)
        )
        keys = sorted(
            map_batches(sampled_chunks_df, sample_keys, "key binary")
            .toArrow()["key"]
            .to_pylist()
        )
        return sorted(
            {keys[len(keys) * shard // n_shards].hex() for shard in range(1, n_shards)}
        )

    def _insert(self, chunks_df: DataFrame) -> DataFrame:
        """Sort, scan and merge one batch in a single job, and return its matches."""
        folder = self.folder
        width = self.match_bytes
        depth = self._depth
        boundaries = np.array(
            [bytes.fromhex(boundary) for boundary in self._state.cuts],
            f"S{depth + _SALT_BYTES}",
        )
        broadcast_boundaries = self._spark.sparkContext.broadcast(boundaries)
        levels = self._state.levels
        retained_levels = list(self._state.levels)
        new_level_size = 1
        while retained_levels and retained_levels[-1][1] == new_level_size:
            new_level_size += retained_levels.pop()[1]
        new_level_id = uuid.uuid4().hex

        def assign_shards(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            for chunk_id in _iter_chunk_ids(record_batches):
                keys, anchors = _compute_suffix_keys(folder, chunk_id, width, depth)
                locations = {name: anchors[name] for name in ANCHOR_DTYPE.names} | {
                    "chunk": np.full(len(keys), chunk_id)
                }
                yield {
                    "shard": np.searchsorted(broadcast_boundaries.value, keys),
                    "key": _as_binary(keys),
                    **locations,
                }

        def scan_and_merge(shard: int, table: pa.Table) -> Columns:
            merged_run = new_run = _SortedRun.sort(
                table.select(["key", *_LOCATION_COLUMNS]), depth
            )
            # A prefix on a shard boundary may also occur in other shards, so always treat it as a match.
            boundary_prefixes = broadcast_boundaries.value[
                max(shard - 1, 0) : shard + 1
            ].astype(f"S{depth}")
            is_match = (
                has_equal_neighbour(new_run.heads)
                | _held(boundary_prefixes, new_run.heads)
                | new_run.is_periodic
            )
            old_matches = []
            for level_index, (level_id, _) in reversed(list(enumerate(levels))):
                old_run = _SortedRun(
                    _read_table(_shard_path(folder, level_id, shard)), depth
                )
                in_old_run = _held(old_run.heads, new_run.heads)
                old_matches.append(
                    old_run.rows.filter(
                        _held(new_run.heads[in_old_run], old_run.heads)
                        | _held(boundary_prefixes, old_run.heads)
                    )
                )
                is_match |= in_old_run
                if level_index >= len(retained_levels):
                    merged_run = merged_run.merge(old_run)
            _write_table(_shard_path(folder, new_level_id, shard), merged_run.rows)
            return pa.concat_tables([new_run.rows.filter(is_match), *old_matches])

        n_partitions = max(shuffle_partitions(self._spark), len(boundaries) + 1)
        suffixes_df = map_batches(
            chunks_df.repartition(n_partitions, "chunk"),
            assign_shards,
            f"shard int, key binary, {LOCATION_SCHEMA}",
        )
        matches_df = map_shards(
            suffixes_df,
            len(boundaries) + 1,
            scan_and_merge,
            f"key binary, {LOCATION_SCHEMA}",
        )
        matches_df = materialize(
            matches_df.select(
                xxhash64(substring("key", 1, depth)).alias("group"), *_LOCATION_COLUMNS
            )
        )
        self._commit(
            replace(
                self._state, levels=[*retained_levels, (new_level_id, new_level_size)]
            )
        )
        return matches_df

    def _commit(self, state: _IndexState) -> None:
        write_bytes(
            self._state_path(sum(size for _, size in state.levels)),
            json.dumps(asdict(state)).encode(),
        )
        self._state = state

    def _state_path(self, batches: int) -> str:
        return f"{self.folder}/state-{batches}.json"


def read_chunk(folder: str, chunk_id: int) -> pa.Table:
    """Read a chunk's ``document`` and ``text`` columns. Locations are byte offsets into its concatenated texts."""
    return _read_table(_chunk_path(folder, chunk_id))


class _SortedRun:
    """One shard of one level: anchors sorted by the ``depth``-byte prefixes (``heads``) of their suffixes."""

    def __init__(self, rows: pa.Table, depth: int):
        self.rows, self._depth = rows, depth
        keys = np.frombuffer(
            concat_texts(rows["key"].combine_chunks())[0], f"S{depth + _SALT_BYTES}"
        )
        self.heads = keys.astype(f"S{depth}")

    @classmethod
    def sort(cls, rows: pa.Table, depth: int) -> _SortedRun:
        return cls(rows.sort_by("key"), depth)

    @property
    def is_periodic(self) -> np.ndarray:
        return self.rows["copies"].to_numpy() > 1

    def merge(self, other: _SortedRun) -> _SortedRun:
        self_indices = np.arange(len(self.heads))
        other_indices = len(self.heads) + np.arange(len(other.heads))
        order = np.insert(
            other_indices, np.searchsorted(other.heads, self.heads), self_indices
        )
        return _SortedRun(
            pa.concat_tables([self.rows, other.rows]).take(order), self._depth
        )


def _held(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Given two sorted arrays, return a mask of the ``lookup_keys`` that are present in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(lookup_keys), bool)
    return (
        sorted_keys[
            np.minimum(np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1)
        ]
        == lookup_keys
    )


def _compute_suffix_keys(
    folder: str, chunk_id: int, width: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sort keys and anchors. Each key is the anchor's prefix followed by a tie-breaking salt."""
    data, offsets = concat_texts(read_chunk(folder, chunk_id)["text"].combine_chunks())
    anchors = choose_anchors(data, offsets, width, depth)
    keys = heads(data, anchors["start"] + anchors["lead"], depth + _SALT_BYTES)
    salts = row_hashes([anchors["start"], np.full(len(anchors), chunk_id)])
    keys[:, depth:] = salts[:, None].view(np.uint8)[:, :_SALT_BYTES]
    return keys.view(f"S{depth + _SALT_BYTES}").ravel(), anchors


def _as_binary(keys: np.ndarray) -> pa.Array:
    return binary_array(keys.tobytes(), np.arange(len(keys) + 1) * keys.itemsize)


def _iter_chunk_ids(record_batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (
        chunk_id
        for record_batch in record_batches
        for chunk_id in record_batch["chunk"].to_pylist()
    )


def _chunk_path(folder: str, chunk_id: int) -> str:
    return f"{folder}/texts/{chunk_id % 4096:03x}/{chunk_id:016x}.arrow"


def _shard_path(folder: str, level_id: str, shard: int) -> str:
    return f"{folder}/levels/{level_id}/{shard}.arrow"


def _write_table(path: str, table: pa.Table) -> None:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with new_file(path) as file, pa.ipc.new_stream(
        file, table.schema, options=options
    ) as writer:
        writer.write_table(table)


def _read_table(path: str) -> pa.Table:
    with open_file(path) as file:
        return pa.ipc.open_stream(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
