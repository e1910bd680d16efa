"""Assign groups of rows to shards that are balanced by bytes, tokens and rows simultaneously.

Each group is a vector of those three sizes, normalised by shard capacity. Groups are assigned largest first, each to
the shard that maximises its dot product with the residual capacity (Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for vector bin packing", 2011).

The heuristic is sequential, so groups are hash-partitioned into lanes, and each lane packs an equal slice of every
shard in its own task. Groups too large for a slice are assigned first, using the same algorithm with fewer lanes.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.spreading import HotKeys, with_running_total
from tickertone.llm.storage import Materializer, store, temporary_tables

DIMENSIONS = ("bytes", "tokens", "rows")

GROUPS_PER_SLICE = 250
"""Target number of groups per shard in each lane."""

MAX_SLICE_SHARE = 0.25
"""Groups larger than this fraction of a slice are assigned before the lanes are packed."""


def assign_shards(
    df: DataFrame,
    num_shards: int,
    weights: Sequence[float] = (1.0, 0.25, 0.05),
    id_column: str = "doc_id",
    group_column: str = "group",
    bytes_column: str = "bytes",
    tokens_column: str = "tokens",
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's index within its shard in a deterministic shuffled order.

    All rows of a group go to the same shard, even if that exceeds its capacity. ``weights`` sets the importance of
    bytes, tokens and rows in the dot product, which decides the trade-off when they can't all be balanced. Ties go to
    the first shard, counting from the lane number. The result doesn't depend on how ``df`` is partitioned.

    Null or negative sizes count as 0, and null is a valid group key. Duplicate rows and rows with a null id each get a
    slot. Other columns pass through unless named ``shard`` or ``slot``; they are shuffled, so drop wide ones first.
    """
    if num_shards < 1 or len(weights) != len(DIMENSIONS) or min(weights) <= 0:
        raise ValueError(
            "there must be a shard, and a positive importance for each of bytes, tokens and rows"
        )
    sizes = [
        F.greatest(F.col(name).cast("bigint"), F.lit(0))
        for name in (bytes_column, tokens_column)
    ]
    sized_rows = df.select(
        F.struct("*"), id_column, F.struct(group_column), *sizes, F.lit(1)
    )
    with temporary_tables(df.sparkSession) as materialize:
        sized_rows = materialize(sized_rows.toDF("row", "id", "group", *DIMENSIONS))
        groups = materialize(sized_rows.groupBy("group").agg(*_dimension_sums()))
        num_groups, totals = _compute_totals(groups)
        capacity = np.maximum(totals, 1) / num_shards
        assignments = _assign_groups_to_shards(
            groups,
            num_groups,
            totals,
            np.tile(capacity, (num_shards, 1)),
            np.sqrt(weights) / capacity,
            materialize,
        )

        hot_keys = HotKeys.among(groups, ["group"], "rows")
        sharded = hot_keys.join(
            sized_rows,
            assignments.selectExpr("group", "shard AS series"),
            ["group"],
            ["id"],
        )
        hashed = sharded.withColumns(
            {
                "position": F.xxhash64("id", "group", "bytes", "tokens"),
                "amount": F.lit(1),
            }
        )
        numbered = with_running_total(
            hashed.select("row", "id", "series", "position", "amount"),
            num_shards,
            ["id"],
            materialize,
        )
        row = (
            F.col("row")
            .withField("shard", F.col("series"))
            .withField("slot", F.col("before"))
        )
        return store(numbered.select(row.alias("row")).select("row.*"))


def write_shards(
    docs: DataFrame, assignments: DataFrame, folder: str, id_column: str = "doc_id"
) -> None:
    """Write ``docs`` to a new ``folder`` as Parquet, partitioned by each id's shard in ``assignments``.

    Each file is sorted by slot, and large shards are written by multiple tasks. Rows with the same id, including
    null, all use that id's lowest (shard, slot) pair.
    """
    locations = assignments.groupBy(F.col(id_column).alias("id")).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    rows = docs.drop("shard", "slot").select(F.struct("*").alias("row"))
    sharded = rows.join(
        locations, F.col("row")[id_column].eqNullSafe(F.col("id"))
    ).select("row.*", "place.*")
    sharded.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)


def pack_vectors(vectors: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of ``vectors``, given each bin's remaining capacity as a row of ``residual``."""
    residual = residual.astype(float)
    bins = np.empty(len(vectors), np.int32)
    for item in np.argsort(-np.square(vectors).sum(axis=1), kind="stable").tolist():
        bins[item] = best_bin = (residual @ vectors[item]).argmax()
        residual[best_bin] -= vectors[item]
    return bins


def _dimension_sums() -> list:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in DIMENSIONS]


def _compute_totals(groups: DataFrame) -> tuple[int, np.ndarray]:
    num_groups, *totals = groups.agg(F.count("*"), *_dimension_sums()).first()
    return num_groups, np.array(totals)


def _assign_groups_to_shards(
    groups: DataFrame,
    num_groups: int,
    totals: np.ndarray,
    capacity: np.ndarray,
    scale: np.ndarray,
    materialize: Materializer,
) -> DataFrame:
    """Add a ``shard`` column to ``groups``. For large groups, only the per-shard load is collected to the driver."""
    num_shards = len(capacity)
    num_lanes = max(1, math.ceil(num_groups / (num_shards * GROUPS_PER_SLICE)))
    if num_lanes == 1:
        return materialize(_pack_lanes(groups, num_lanes, capacity, scale))
    limits = (totals * MAX_SLICE_SHARE / (num_lanes * num_shards)).tolist()
    is_large = reduce(
        or_, (F.col(name) > limit for name, limit in zip(DIMENSIONS, limits))
    )
    large_groups = _assign_groups_to_shards(
        groups.filter(is_large),
        *_compute_totals(groups.filter(is_large)),
        capacity,
        scale,
        materialize
    )
    residual = capacity.copy()
    for shard, *load in large_groups.groupBy("shard").agg(*_dimension_sums()).collect():
        residual[shard] -= load
    return large_groups.union(
        materialize(_pack_lanes(groups.filter(~is_large), num_lanes, residual, scale))
    )


def _pack_lanes(
    groups: DataFrame, num_lanes: int, residual: np.ndarray, scale: np.ndarray
) -> DataFrame:
    def pack_lane(lane: pa.Table) -> pa.Table:
        lane, shard_offset = lane.sort_by("order"), lane["lane"][0].as_py() % len(
            residual
        )
        vectors = np.stack([lane[name].to_numpy() for name in DIMENSIONS], axis=1)
        bins = pack_vectors(
            vectors * scale,
            np.roll(residual, -shard_offset, axis=0) * scale / num_lanes,
        )
        return lane.drop_columns(["order", "lane"]).append_column(
            "shard", pa.array((bins + shard_offset) % len(residual))
        )

    groups_with_lane = groups.withColumn("order", F.xxhash64("group")).withColumn(
        "lane", F.pmod("order", F.lit(num_lanes))
    )
    return groups_with_lane.groupBy("lane").applyInArrow(
        pack_lane, groups.withColumn("shard", F.lit(None).cast("int")).schema
    )
