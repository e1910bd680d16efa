"""Skew-resistant joins, row numbers and running totals that distribute a key's rows across tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm.storage import Materializer, store, temporary_tables
from tickertone.operators.joins import join_null_safe

HOT_ROWS = 500
"""Row count above which a key is considered hot."""

MAX_HOT_KEYS = 1024
"""Maximum number of keys to salt, most frequent first. Every other key accounts for under 0.1% of the rows."""

TILE_COLUMNS = ["key", "tile_row", "tile_column"]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent keys and the number of salt buckets per key."""

    hashes: tuple[int, ...]
    salts: int

    @classmethod
    def among(cls, key_counts: DataFrame, keys: Sequence[str], count: str) -> "HotKeys":
        """Find the hot ``keys`` in ``key_counts``, where ``count`` names the column with each key's row count."""
        hot_keys = (
            key_counts.filter(F.col(count) > HOT_ROWS)
            .select(F.xxhash64(*keys), count)
            .toDF("hash", "rows")
        )
        counts_by_hash = dict(
            hot_keys.orderBy(F.desc("rows"), "hash").limit(MAX_HOT_KEYS).collect()
        )
        num_salts = math.ceil(max(counts_by_hash.values(), default=1) / HOT_ROWS)
        return cls(
            tuple(counts_by_hash),
            min(num_salts, 4 * shuffle_partitions(key_counts.sparkSession)),
        )

    def include(self, *keys: str | Column) -> Column:
        """Return a boolean column that is true where the given columns form a hot key."""
        return F.xxhash64(*keys).isin(*self.hashes)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: list[str],
        spread_by: list[str],
        how="inner",
    ) -> DataFrame:
        """Inner or left join ``rows`` to ``lookup``, salting hot keys by a hash of the ``spread_by`` columns."""
        if not self.hashes:
            return rows.join(lookup, keys, how)
        num_salts = F.when(self.include(*keys), self.salts).otherwise(1)
        salted = rows.withColumn(
            "_salt", F.pmod(F.xxhash64(*spread_by), num_salts).cast("int")
        )
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def tiled(
    left: DataFrame,
    right: DataFrame,
    spread_by: str,
    side: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Tile both DataFrames so that a join on :data:`TILE_COLUMNS` matches each pair with the same ``key`` exactly once.

    Each tile holds up to roughly ``side`` rows from each DataFrame; larger keys are split into a grid of tiles.
    """
    tagged_keys = left.select("key", F.lit(True).alias("is_left")).union(
        right.select("key", F.lit(False))
    )
    grid_sizes = tagged_keys.groupBy("key").agg(
        F.ceil(F.count_if("is_left") / side).alias("tile_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / side).alias("tile_columns"),
    )
    skewed_keys = materialize(grid_sizes.filter("tile_rows > 1 OR tile_columns > 1"))

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(spread_by), F.greatest(f"{salt_axis}s", F.lit(1)))
        replicas = F.explode(
            F.sequence(F.lit(0), F.greatest(f"{replica_axis}s", F.lit(1)) - 1)
        )
        return df.join(skewed_keys, "key", "left").select(
            *df.columns, salt.alias(salt_axis), replicas.alias(replica_axis)
        )

    return assign_tiles(left, "tile_row", "tile_column"), assign_tiles(
        right, "tile_column", "tile_row"
    )


def with_row_numbers(
    df: DataFrame, key: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add ``number``, a zero-based row number within each ``key`` in the given order. Null is a valid key.

    Rows are range-partitioned and sorted with a unique tiebreaker, so even identical rows can span partitions. Each
    task numbers its own partition, and the window function runs only over the per-partition counts.
    """
    with temporary_tables(df.sparkSession) as materialize:
        ordered = materialize(
            df.withColumn("_mark", F.monotonically_increasing_id())
        ).orderBy(key, *order_by, "_mark")
        position_columns = {
            "_range": F.spark_partition_id(),
            "_mark": F.monotonically_increasing_id(),
        }
        ordered = store(ordered.withColumns(position_columns))
    range_stats = ordered.groupBy(key, "_range").agg(
        F.count("*").alias("rows"), F.min("_mark").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy(key).orderBy("_range")
    ) - F.col("rows")
    offsets = store(
        range_stats.select(
            key, "_range", (preceding_rows - F.col("first")).alias("_shift")
        )
    )
    joined = join_null_safe(ordered, offsets, [key, "_range"], "inner")
    return joined.select(
        *df.columns, (F.col("_mark") + F.col("_shift")).alias("number")
    )


def with_running_total(
    df: DataFrame,
    num_series: int,
    tiebreakers: Sequence[str],
    materialize: Materializer,
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``amount`` within each ``series``.

    Rows are ordered by ``position``, a 64-bit hash, and then by ``tiebreakers``. Each range of positions is summed in
    one task. Only the range totals are combined across tasks, and there are just a few per shuffle partition.
    """
    num_ranges = min(16 * shuffle_partitions(df.sparkSession), 2**19) // num_series
    bucketed = df.withColumn(
        "range", F.shiftright("position", 64 - max(1, num_ranges.bit_length()))
    )

    def exclusive_sum(window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("amount")

    range_window = Window.partitionBy("series", "range").orderBy(
        "position", *tiebreakers
    )
    local_sums = materialize(bucketed.withColumn("before", exclusive_sum(range_window)))
    totals = local_sums.groupBy("series", "range").agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        "series",
        "range",
        exclusive_sum(Window.partitionBy("series").orderBy("range")).alias("base"),
    )
    joined = local_sums.join(
        materialize(offsets).hint("broadcast"), ["series", "range"]
    )
    return joined.select(*df.columns, (F.col("base") + F.col("before")).alias("before"))
