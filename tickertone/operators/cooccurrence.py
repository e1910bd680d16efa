"""Weighted co-occurrence counts for pairs of items in the same set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions.columns import aliased_exprs

BLOCK_SIZE = 64


def sum_pair_weights(
    df: DataFrame,
    items_col: str,
    weight_cols: Sequence[str],
    tile_width: int = BLOCK_SIZE,
) -> DataFrame:
    """For each co-occurring item pair ``a`` < ``b``, sum each weight column over the sets containing both items.

    ``items_col`` must be a sorted array of distinct items, and identical sets should be pre-aggregated into one row
    with summed weights. Every generated pair appears in the result, and pairs are partially aggregated before the
    shuffle. Large sets are split into square tiles and rebalanced, so no single task explodes an entire set.
    """
    last_block = f"int(greatest(size({items_col}) - 1, 0) div {tile_width})"
    return (
        df.filter(f"size({items_col}) > 1")
        .selectExpr("*", f"explode(sequence(0, {last_block})) AS _i")
        .selectExpr("*", f"explode(sequence(_i, {last_block})) AS _j")
        .selectExpr(
            f"slice({items_col}, _i * {tile_width} + 1, {tile_width}) AS _rows",
            f"slice({items_col}, _j * {tile_width} + 1, {tile_width}) AS _columns",
            *weight_cols,
        )
        .hint("rebalance")
        .selectExpr("explode(_rows) AS a", "_columns", *weight_cols)
        .selectExpr("a", "explode(_columns) AS b", *weight_cols)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(*aliased_exprs(**{name: f"sum({name})" for name in weight_cols}))
    )
