"""Join helpers that handle large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.runtime import materialize

BROADCAST_LIMIT_SETTING = "spark.tickertone.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame's JSON-serialized size is within the broadcast limit."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is within the broadcast limit.

    Larger inputs get a sort-merge join hint, which lets Spark split skewed partitions at runtime.
    """
    materialized_df = materialize(df)
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a left-sided join on ``keys`` with null-safe equality, keeping only the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column], spread_by: str
) -> DataFrame:
    """Add group aggregates to every row with a salted join, since a window would shuffle each group to one task.

    Rows are salted by ``spread_by``, a column that varies within a group. A group's aggregates are replicated
    only to the salts its rows use. Rows with a null key are dropped.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(
        "_salt", F.expr(f"pmod(xxhash64(`{spread_by}`), {num_salts})")
    )
    aggregates_df = salted_df.groupBy(*keys).agg(
        F.expr("explode(collect_set(_salt)) AS _salt"), *agg_exprs
    )
    return salted_df.join(aggregates_df, [*keys, "_salt"]).drop("_salt")
