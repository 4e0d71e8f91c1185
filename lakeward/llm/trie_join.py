"""Similarity self-join of fingerprints by Hamming distance, using a binary trie.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their prefixes, and prunes a pair
as soon as it exceeds the maximum distance. Spark traverses the top of the trie: each fingerprint row carries the
XOR mask between its node and the partner node, and node pairs with too many fingerprints are split further.
Once a pair is small enough, a single task traverses its remaining levels.

The trie is dense near the root, so allowing mismatches there would replicate each fingerprint into hundreds of pairs.
The first ``64 // (distance + 1)`` levels therefore require an exact match, and there is one trie for each rotation
by that many bits. No match is missed: by the pigeonhole principle, at least one leading segment has no mismatches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    when,
)

from lakeward.llm.arrays import bit_masks, lengths_to_offsets
from lakeward.llm.tasks import Columns, map_groups
from lakeward.operators.joins import skew_join, union_all
from lakeward.session import materialize

BITS = 64
MAX_FINGERPRINTS_PER_TASK = 1 << 15
LEVELS_PER_SPLIT = 6

_FRONTIER_BATCH_SIZE = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    max_group_size: int = MAX_FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges ``(a, b)`` that cluster the distinct ``fingerprint`` values by Hamming distance.

    The edges have the same connected components as the full set of pairs within ``max_distance``. Regardless of
    skew, a task processes at most ``max_group_size`` fingerprints at a time and returns fewer edges than that:
    a spanning forest of the pairs it found. ``fingerprints`` is scanned several times.
    """
    if max_group_size < 2:
        raise ValueError("a pair of nodes must be able to hold two fingerprints")
    segment_bits = BITS // (max_distance + 1)
    pairs = _explode_rotations(
        fingerprints, sorted({i * segment_bits for i in range(max_distance + 1)})
    )
    depth = 0
    levels = max((4 * fingerprints.count() // max_group_size).bit_length(), 1)
    small_pairs = []
    while True:
        pairs = _descend(pairs, depth, levels, max_distance, segment_bits)
        oversized = materialize(_find_oversized_pairs(pairs, max_group_size))
        if oversized.isEmpty():
            break
        small_pairs.append(
            skew_join(pairs, oversized, "pair", "left_anti", spread="fingerprint")
        )
        pairs = materialize(
            skew_join(
                pairs,
                oversized.filter("both_filled"),
                "pair",
                "left_semi",
                spread="fingerprint",
            )
        )
        depth, levels = depth + levels, min(LEVELS_PER_SPLIT, BITS - depth - levels)

    def link_group(_: str, members: pa.Table) -> Columns:
        values = members["fingerprint"].to_numpy().view(np.uint64)
        sides = members["side"].to_numpy()
        values = values[np.lexsort((values, sides))]
        split = int(np.count_nonzero(sides < 0))
        roots = (
            (0, split, split, len(values))
            if sides.any()
            else (0, len(values), 0, len(values))
        )
        labels = _label_components(
            len(values), _find_leaf_pairs_within_distance(values, roots, max_distance)
        )
        is_non_root = labels != np.arange(len(values))
        rotation = members["rotation"][0].as_py()
        unrotated = (values >> rotation | values << -rotation % BITS).view(np.int64)
        return {"a": unrotated[is_non_root], "b": unrotated[labels[is_non_root]]}

    members = union_all([*small_pairs, pairs]).select(
        "pair", "side", "rotation", "fingerprint"
    )
    return map_groups(members, "pair", link_group, "a long, b long")


def _explode_rotations(fingerprints: DataFrame, rotations: list[int]) -> DataFrame:
    """Replicate each fingerprint to the root of every trie, rotated left by that trie's ``rotation``."""
    rotation = col("rotation")
    left = call_function("shiftleft", col("fingerprint"), rotation)
    right = call_function(
        "shiftrightunsigned", col("fingerprint"), (BITS - rotation) % BITS
    )
    exploded_df = fingerprints.select(
        "fingerprint", explode(lit(rotations)).alias("rotation")
    )
    return exploded_df.withColumns(
        {"fingerprint": left.bitwiseOR(right), "differing": lit(0).cast("long")}
    )


def _descend(
    pairs: DataFrame, depth: int, levels: int, max_distance: int, exact_levels: int
) -> DataFrame:
    """Descend ``levels`` levels, assigning each fingerprint to every node pair still within ``max_distance``.

    ``pair`` is the node pair's key. ``side`` is -1 or 1 for the node containing the fingerprint, or 0 for a self-pair.
    """
    suffix_bits = BITS - depth - levels
    flippable_bits = min(max(depth + levels - exact_levels, 0), levels)
    flip_masks = explode(
        lit(np.array(bit_masks(flippable_bits, max_distance), np.int64))
    )
    candidates = pairs.select(
        "fingerprint", "rotation", "differing", flip_masks.alias("turn")
    )
    candidates = candidates.withColumn(
        "differing", col("differing").bitwiseOR(shiftleft("turn", suffix_bits))
    )
    node = shiftright("fingerprint", suffix_bits)
    partner = node.bitwiseXOR(shiftright("differing", suffix_bits))
    pair_key = concat_ws(
        ":", "rotation", lit(suffix_bits), least(node, partner), greatest(node, partner)
    )
    side = when(node < partner, -1).when(node > partner, 1).otherwise(0)
    within_distance = candidates.filter(bit_count("differing") <= max_distance)
    return within_distance.select(
        "fingerprint",
        "rotation",
        "differing",
        pair_key.alias("pair"),
        side.alias("side"),
    )


def _find_oversized_pairs(pairs: DataFrame, max_group_size: int) -> DataFrame:
    """Return the node pairs that are too large for one task. Those with an empty node can be pruned."""
    both_non_empty = (F.min("side") + F.max("side") == 0).alias("both_filled")
    sizes = pairs.groupBy("pair").agg(count("*").alias("size"), both_non_empty)
    return sizes.filter(col("size") > max_group_size).drop("size")


def _find_leaf_pairs_within_distance(
    values: np.ndarray, roots: tuple, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of values within ``max_distance`` of each other, one from each of two sorted ranges.

    A trie node is a range of ``values``, and a node pair is a column ``(start, end, start, end, distance)``.
    The traversal is depth-first over batches of node pairs to bound memory usage.
    """
    cumulative_zeros = [
        lengths_to_offsets(~values >> bit & 1).astype(np.int32) for bit in range(BITS)
    ]
    stack = [(BITS - 1, np.array([*roots, 0], np.int32)[:, None])]
    while stack:
        bit, nodes = stack.pop()
        is_leaf_pair = (nodes[1] - nodes[0] == 1) & (nodes[3] - nodes[2] == 1)
        a = nodes[0, is_leaf_pair]
        b = nodes[2, is_leaf_pair]
        is_match = (np.bitwise_count(values[a] ^ values[b]) <= max_distance) & (a != b)
        yield a[is_match], b[is_match]
        children = _child_pairs(
            nodes[:, ~is_leaf_pair], cumulative_zeros[bit], max_distance
        )
        for start in range(0, children.shape[1], _FRONTIER_BATCH_SIZE):
            stack.append((bit - 1, children[:, start : start + _FRONTIER_BATCH_SIZE]))


def _child_pairs(
    nodes: np.ndarray, cumulative_zeros: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within ``max_distance``. A self-pair yields each child pair only once."""
    a_start, a_end, b_start, b_end, distances = nodes
    a_bounds = (
        a_start,
        a_start + cumulative_zeros[a_end] - cumulative_zeros[a_start],
        a_end,
    )
    b_bounds = (
        b_start,
        b_start + cumulative_zeros[b_end] - cumulative_zeros[b_start],
        b_end,
    )
    children = []
    for a, b in ((0, 0), (0, 1), (1, 0), (1, 1)):
        pair = np.stack(
            [*a_bounds[a : a + 2], *b_bounds[b : b + 2], distances + (a != b)]
        )
        is_valid = (
            (pair[0] < pair[1])
            & (pair[2] < pair[3])
            & (pair[4] <= max_distance)
            & (pair[0] <= pair[2])
        )
        children.append(pair.compress(is_valid, axis=1))
    return np.concatenate(children, axis=1)


def _label_components(
    n_vertices: int, edges: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Label each vertex with the smallest vertex index in its connected component."""
    labels = np.arange(n_vertices)
    for a, b in edges:
        while (unmerged := labels[a] != labels[b]).any():
            a, b = labels[a[unmerged]], labels[b[unmerged]]
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(labels, labels[labels]):
                labels = labels[labels]
    return labels
