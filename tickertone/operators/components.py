"""Connected components by iterative graph contraction.

In each iteration, every task merges the nodes connected by its own edges. Conflicting root assignments across
tasks form the next, smaller graph. Roots are chosen in a hash order that is reseeded every iteration, so a
chain shrinks by a constant factor per iteration regardless of its node IDs (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.joins import with_group_aggregates
from tickertone.runtime import materialize

# The merge step runs on executors. Pickle it by value so they don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_MERGE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_merge: int = EDGES_PER_MERGE
) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges with string endpoints ``a`` and ``b``.

    A component is identified by one of its nodes. Each task buffers about ``edges_per_merge`` edges at a time,
    and the edges of a high-degree node are split across tasks.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        merge_fn = partial(
            _merge_locally, seed=len(mappings), edges_per_merge=edges_per_merge
        )
        local_roots = materialize(
            edges.hint("rebalance", "b").mapInPandas(
                merge_fn, "node string, root string"
            )
        )
        # A node has one row per task that processed it; all of its local roots belong to the same component.
        resolved_roots = materialize(
            with_group_aggregates(
                local_roots,
                ["node"],
                aliased_exprs(component="min(root)"),
                spread_by="root",
            )
        )
        mappings.append(
            resolved_roots.where("root = component")
            .select("node", "component")
            .distinct()
        )
        edges = (
            resolved_roots.where("root != component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_ids = materialize(components.toDF("component", "final"))
        components = mapping.join(final_ids, "component", "left").selectExpr(
            "node", "coalesce(final, component) component"
        )
    return components


def _merge_locally(
    batches: Iterator[pd.DataFrame], seed: int, edges_per_merge: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_merge:
            yield _find_roots(pd.concat(buffer), seed)
            buffer = []
    if buffer:
        yield _find_roots(pd.concat(buffer), seed)


def _find_roots(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node to its root using union-find. The root is the component's first node in seeded hash order."""
    codes, nodes = pd.factorize(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    )
    hash_order = np.argsort(
        pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False)
    )
    nodes, (a, b) = nodes[hash_order], np.split(np.argsort(hash_order)[codes], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
