"""Weighted PageRank of an undirected graph."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.frames import union_by_name
from tickertone.operators.joins import with_group_aggregates
from tickertone.runtime import materialize

_STEPS_PER_CHECKPOINT = 8
_MAX_STEPS = 2_000
_HUB_DEGREE = 1_000_000


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``node``, ``degree``, ``strength`` and ``rank`` for distinct edges ``a``, ``b`` with positive ``weight``.

    Iteration stops once no node's residual exceeds ``tolerance`` times the teleport term, which guarantees each
    rank is within the relative ``tolerance`` of the exact solution. The transition matrix of an undirected graph
    has real eigenvalues, so Chebyshev acceleration applies and cuts the iteration count by about two thirds.
    """
    arcs = edges.selectExpr(
        "inline(array(struct(a AS node, b AS target), struct(b AS node, a AS target)))",
        "weight",
    )
    agg_exprs = aliased_exprs(degree="count(*)", strength="sum(weight)")
    arcs = materialize(
        with_group_aggregates(
            materialize(arcs), ["node"], agg_exprs, spread_by="target"
        )
    )
    nodes = materialize(arcs.select("node", "degree", "strength").distinct())
    node_count, total_strength, max_degree = nodes.selectExpr(
        "count(*)", "sum(strength)", "max(degree)"
    ).first()
    if node_count == 0:
        return nodes.selectExpr("*", "double(NULL) AS rank")

    # Self-loops with a null share carry each node's last two ranks, so a step needs only one join and one aggregation.
    transitions = union_by_name(
        [
            arcs.selectExpr("node", "target", "weight / strength AS share"),
            nodes.selectExpr("node", "node AS target"),
        ]
    )
    teleport = (1 - damping) / node_count
    initial_rank = f"{teleport}D + {damping}D * strength / {total_strength}"
    state = nodes.selectExpr(
        "node", f"{initial_rank} AS latest", f"{initial_rank} AS previous"
    )
    for step, momentum in zip(range(1, _MAX_STEPS + 1), _chebyshev_weights(damping)):
        if max_degree > _HUB_DEGREE:
            # Spark splits a hub node's skewed partition across tasks only if this side has its own shuffle.
            state = state.hint("rebalance")
        state = (
            transitions.join(state.hint("shuffle_hash"), "node")
            .groupBy("target")
            .agg(
                *aliased_exprs(
                    walked=f"{teleport}D + {damping}D * sum(share * latest)",
                    latest="max(if(share IS NULL, latest, NULL))",
                    previous="max(if(share IS NULL, previous, NULL))",
                )
            )
            .selectExpr(
                "target AS node",
                f"previous + {momentum}D * (walked - previous) AS latest",
                "latest AS previous",
                "abs(walked - latest) AS previous_residual",
            )
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            state = materialize(state)
            if state.filter(f"previous_residual > {tolerance * teleport}D").isEmpty():
                return nodes.join(state.selectExpr("node", "previous AS rank"), "node")
    raise ArithmeticError(
        f"ranks did not come within {tolerance} of the solution in {_MAX_STEPS} steps"
    )


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
