"""Tests that generic operators match brute-force results and that their query plans handle skewed keys."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_executed_plan, collect_tuples
from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import HOUR
from tickertone.operators import checks
from tickertone.operators.changes import apply_changes, compute_changes
from tickertone.operators.components import connected_components
from tickertone.operators.cooccurrence import sum_pair_weights
from tickertone.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    with_group_aggregates,
)
from tickertone.operators.pagerank import pagerank
from tickertone.operators.ranking import keep_first, top_k
from tickertone.operators.timelines import as_of_join, find_gaps, collapse_to_intervals
from tickertone.runtime import default_setting

SERIES_SCHEMA = {"key": "string", "at": "timestamp", "value": "bigint"}


def timestamp_at_minute(minute):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)


@pytest.fixture(scope="module")
def series():
    """Return time series for two keys, with several rows per hour before and after the Unix epoch and long gaps."""
    rng = random.Random(3)
    minutes = [minute for minute in range(-600, 600) if minute // 150 % 3]
    return [
        (key, timestamp_at_minute(minute), rng.choice([1, 1, 2]))
        for key in "ab"
        for minute in sorted(rng.sample(minutes, 70))
    ]


def test_as_of_join(spark, series):
    events = [
        (key, timestamp_at_minute(minute))
        for key in "abc"
        for minute in range(-650, 650, 5)
    ] + [("a", None), (None, timestamp_at_minute(0))] * 2
    tolerance = timedelta(minutes=100)
    offsets = {"now": timedelta(0), "later": timedelta(minutes=45)}

    def get_latest_timestamp(key, as_of):
        return max(
            (
                ts
                for row_key, ts, _ in series
                if row_key == key and as_of - tolerance < ts <= as_of
            ),
            default=None,
        )

    input_dfs = make_df(
        spark, {"key": "string", "moment": "timestamp"}, events
    ), make_df(spark, SERIES_SCHEMA, series)
    joined = as_of_join(
        *input_dfs, "key", "moment", "at", offsets, tolerance, slice_length=HOUR
    )
    expected = [
        (
            key,
            ts,
            *(
                ts and get_latest_timestamp(key, ts + offset)
                for offset in offsets.values()
            ),
        )
        for key, ts in events
    ]
    assert Counter(
        collect_tuples(joined.selectExpr("key", "moment", "now.at AS now", "later.at"))
    ) == Counter(expected)


def test_intervals_merge_across_time_buckets(spark, series):
    expected = []
    for key in "ab":
        runs = [
            list(run)
            for _, run in groupby(
                (row for row in series if row[0] == key), lambda row: row[2]
            )
        ]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, i, run[0][2], run[0][1], end, len(run))
            for i, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    assert (
        sorted(
            collect_tuples(
                collapse_to_intervals(
                    make_df(spark, SERIES_SCHEMA, series), "key", "at", ["value"], HOUR
                )
            )
        )
        == expected
    )


def test_finds_only_gaps_longer_than_threshold(spark, series):
    threshold = timedelta(minutes=10)
    expected = [
        (a[0], a[1], b[1])
        for a, b in pairwise(series)
        if a[0] == b[0] and b[1] - a[1] > threshold
    ]
    assert (
        sorted(
            collect_tuples(
                find_gaps(
                    make_df(spark, SERIES_SCHEMA, series * 2), "key", "at", threshold
                )
            )
        )
        == expected
    )


def test_connected_components_merge_across_tasks(spark):
    chain = [(f"chain{number:03}", f"chain{number + 1:03}") for number in range(300)]
    star = [(f"star{number}", "star") for number in range(200)]
    edges = chain + star + [("pair1", "pair2"), ("pair2", "pair1"), ("loop", "loop")]
    random.Random(1).shuffle(edges)
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "40"):
        assignments = collect_tuples(
            connected_components(
                make_df(spark, {"a": "string", "b": "string"}, edges),
                edges_per_merge=40,
            )
        )
    assert sorted(node for node, _ in assignments) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({component for _, component in assignments}) == 4
    assert all(node[:4] == component[:4] for node, component in assignments)


@pytest.mark.parametrize("hub_degree", [10, 1000])
def test_pagerank_converges_within_tolerance_on_slowly_mixing_graph(
    spark, monkeypatch, hub_degree
):
    monkeypatch.setattr("tickertone.operators.pagerank._HUB_DEGREE", hub_degree)
    edges = [(node, node + 1, 1 + node % 3) for node in range(30)] + [
        (0, node, 500) for node in range(31, 60)
    ]
    edges.append((60, 61, 1))
    weights = np.zeros((62, 62))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    exact = np.linalg.solve(
        np.eye(62) - 0.85 * weights / weights.sum(axis=0), np.full(62, 0.15 / 62)
    )
    ranked = sorted(
        collect_tuples(
            pagerank(
                make_df(spark, {"a": "int", "b": "int", "weight": "bigint"}, edges)
            )
        )
    )
    assert [row[:3] for row in ranked] == [
        (node, sum(row > 0), sum(row)) for node, row in enumerate(weights)
    ]
    assert [row[3] for row in ranked] == pytest.approx(exact, rel=1e-4)


def test_tiled_cooccurrence_counts_each_pair_once(spark):
    weight_by_size = {1: 5, 2: 1, 4: 2, 11: 3}
    sizes_df = make_df(
        spark, {"size": "int", "weight": "bigint"}, weight_by_size.items()
    )
    totals = sum_pair_weights(
        sizes_df.selectExpr("sequence(1, size) AS items", "weight"),
        "items",
        ["weight"],
        tile_width=4,
    )
    expected = Counter()
    for size, weight in weight_by_size.items():
        expected.update(dict.fromkeys(combinations(range(1, size + 1), 2), weight))
    assert {(a, b): total for a, b, total in collect_tuples(totals)} == expected


def test_ranking_limits_groups_before_shuffle(spark):
    df = spark.range(5000).selectExpr("id % 2 AS key", "id")
    assert (
        "Partial"
        in get_executed_plan(keep_first(df, ["key"], [F.desc("id")])).partition(
            "Exchange"
        )[2]
    )
    above_threshold_df = top_k(df, ["key"], [F.desc("id")], 1500, "place")
    assert sorted(collect_tuples(above_threshold_df, "id", "place")) == [
        (n, (5001 - n) // 2) for n in range(2000, 5000)
    ]


def test_group_aggregates_distribute_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("'hot' AS key", "id")
    with (
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        default_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        totals = with_group_aggregates(
            skewed_df, ["key"], aliased_exprs(size="count(*)"), spread_by="id"
        )
        partition_counts = Counter(
            collect_tuples(totals.select("size", F.spark_partition_id()))
        )
    assert {size for size, _ in partition_counts} == {
        4000
    } and partition_counts.total() == 4000
    assert len(partition_counts) > 1


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    with default_setting(spark, BROADCAST_LIMIT_SETTING, "1000"):
        small_join, large_join = (
            spark.range(10**9).join(broadcast_if_small(spark.range(size)), "id")
            for size in (10, 1000)
        )
    assert "BroadcastHashJoin" in get_executed_plan(small_join)
    assert "Broadcast" not in get_executed_plan(large_join)


def test_applying_changes_reproduces_new_table_idempotently(spark):
    fields = {"key": "string", "value": "double"}
    old_df = make_df(
        spark,
        fields,
        [("gone", 1.0), ("near", 1.0), ("null", None), ("set", None), (None, 1.0)],
    )
    new_df = make_df(
        spark,
        fields,
        [("new", None), ("near", 1.001), ("null", None), ("set", 0.0), (None, 2.0)],
    )
    changes = compute_changes(old_df, new_df, ["key"], {"value": 0.01}).filter(
        "change_type != 'unchanged'"
    )
    expected_change_types = {
        "gone": "deleted",
        "new": "inserted",
        "set": "updated",
        None: "updated",
    }
    assert dict(collect_tuples(changes, "key", "change_type")) == expected_change_types
    applied_twice = apply_changes(
        apply_changes(old_df, changes, ["key"]), changes, ["key"]
    )
    assert Counter(collect_tuples(applied_twice)) == Counter(
        (dict(collect_tuples(new_df)) | {"near": 1.0}).items()
    )


def test_each_check_type_detects_injected_violations(spark):
    fields = {"id": "string", "part": "string", "score": "double"}
    rows = [
        ("a", None, -1.0),
        ("a", None, 1.0),
        (None, "x", None),
        (None, "X", 1.0001),
        ("b", "X", 0.0),
    ]
    tables = {
        "child": make_df(spark, fields, rows),
        "parent": make_df(spark, fields, [("b",), ("b",), (None,)]),
    }
    expected_failures = {
        checks.NotNull("id"): 2,
        checks.ValueBetween("score", -1, 1): 1,
        checks.AcceptedValues("part", ("x",)): 1,
        checks.Unique("id"): 1,
        checks.Unique("score"): 0,
        checks.UniqueCombination(("id", "part")): 1,
        checks.Relationship("id", "parent", "id"): 2,
    }
    report = collect_tuples(
        checks.count_failures({"child": list(expected_failures)}, tables.get)
    )
    assert sorted(report) == sorted(
        ("child", check.name, ",".join(check.columns), n)
        for check, n in expected_failures.items()
    )
