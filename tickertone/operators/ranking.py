"""Top-k selection and deduplication per group.

Spark plans a ``row_number`` filter as a partial limit before the shuffle (``WindowGroupLimit``). Each task
therefore shuffles at most ``k`` rows per group, regardless of data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group by ``order_by``, with a 1-based ``rank_col``. Null keys compare as equal."""
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark adds no partial limit above this threshold, so limit each input partition first.
        partition_tagged_df = df.withColumn("_share", F.spark_partition_id())
        df = _rank_and_limit(
            partition_tagged_df, [*keys, "_share"], order_by, k, rank_col
        ).drop("_share", rank_col)
    return _rank_and_limit(df, keys, order_by, k, rank_col)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare as equal."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def _rank_and_limit(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {k}")
