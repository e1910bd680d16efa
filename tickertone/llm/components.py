"""Connected components labelled by their minimum node, using only DataFrame operations.

Each iteration contracts the graph: every node is mapped to a representative, the minimum of itself and its neighbours,
and edges between different representatives form the next, smaller graph. Duplicate clusters have a small diameter and
converge in a few iterations. The remaining graph may contain long chains, so later iterations choose representatives
by a new hash order each time, which shrinks any graph by a constant
factor per step (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.spreading import HotKeys
from tickertone.llm.storage import Materializer

STEPS_IN_NODE_ORDER = 5


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum reachable node) from a two-column undirected edge list.

    Nodes may be of any orderable type. Self-loops and edges with a null endpoint are ignored.
    """
    edges_df = _normalize_edges(edges_df, materialize)
    return (
        edges_df.toDF("node", "component")
        if edges_df.isEmpty()
        else _contract_graph(edges_df, 0, materialize)
    )


def _normalize_edges(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    return materialize(
        edges_df.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_graph(
    edges_df: DataFrame, step: int, materialize: Materializer
) -> DataFrame:
    adjacency_df = edges_df.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    labels_df = materialize(
        adjacency_df.groupBy("node").agg(
            _first_neighbour(step).alias("place"), F.count("*").alias("degree")
        )
    )
    hot_keys = HotKeys.among(labels_df, ["node"], "degree")
    labels_df = labels_df.drop("degree")

    source_labelled_df = hot_keys.join(
        edges_df, labels_df.toDF("a", "place_a"), ["a"], ["b"]
    )
    labelled_edges_df = hot_keys.join(
        source_labelled_df, labels_df.toDF("b", "place_b"), ["b"], ["a"]
    )
    contracted_edges_df = _normalize_edges(
        labelled_edges_df.select("place_a", "place_b"), materialize
    )
    if contracted_edges_df.isEmpty():
        components_df = labels_df.toDF("node", "component")
    else:
        contracted_components_df = _contract_graph(
            contracted_edges_df, step + 1, materialize
        ).toDF("place", "component")
        joined_df = hot_keys.join(
            labels_df, contracted_components_df, ["place"], ["node"], "left"
        )
        components_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, place) AS component")
        )
    return (
        _relabel_by_min_node(components_df, materialize)
        if step == STEPS_IN_NODE_ORDER
        else components_df
    )


def _first_neighbour(step: int) -> Column:
    if step < STEPS_IN_NODE_ORDER:
        return F.min(F.least("node", "other"))
    endpoints = F.col("node"), F.col("other")
    ranked = [
        F.struct(F.xxhash64(F.lit(step), endpoint).alias("rank"), endpoint.alias("end"))
        for endpoint in endpoints
    ]
    return F.min(F.least(*ranked))["end"]


def _relabel_by_min_node(
    components_df: DataFrame, materialize: Materializer
) -> DataFrame:
    labels_df = materialize(
        components_df.groupBy("component").agg(
            F.min("node").alias("smallest"), F.count("*").alias("nodes")
        )
    )
    joined_df = HotKeys.among(labels_df, ["component"], "nodes").join(
        components_df, labels_df, ["component"], ["node"]
    )
    return joined_df.selectExpr("node", "smallest AS component")
