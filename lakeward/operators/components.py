"""Connected components by randomized contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each iteration
merges nodes into their neighbours, removing a constant fraction of the nodes. A chain of n keys
takes about log n iterations, whereas label propagation would take n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lakeward.operators.joins import skew_join
from lakeward.session import materialize, materialize_for_size_stats


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in a two-column edge list, treated as undirected."""
    edges = materialize(edge_list.toDF("a", "b").distinct())
    contractions = []
    while not contractions or not edges.isEmpty():
        representatives = materialize(
            _choose_representatives(edges, seed=len(contractions))
        )
        contractions.append(representatives)
        edges = materialize(_contract_edges(edges, representatives))

    components = contractions.pop()
    for representatives in reversed(contractions):
        component_lookup = components.toDF("leader", "final")
        joined_df = skew_join(
            representatives, component_lookup, "leader", "left", spread="node"
        )
        components = materialize_for_size_stats(
            joined_df.select("node", coalesce("final", "leader").alias("leader"))
        )
    return components.toDF("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    ranked_endpoints = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked_endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""
    joined_df = skew_join(edges, representatives.toDF("a", "a_leader"), "a", spread="b")
    contracted_df = skew_join(
        joined_df, representatives.toDF("b", "b_leader"), "b", spread="a"
    ).filter("a_leader <> b_leader")
    endpoints = ("a_leader", "b_leader")
    return contracted_df.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
