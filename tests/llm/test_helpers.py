"""Tests for text batching, table storage, hot key handling, running totals and connected components."""

import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import reference_components
from tests.support import make_df, get_executed_plan, collect_tuples
from tickertone.llm.batches import SLICE_BYTES, Words, with_arrow_columns, to_valid_text
from tickertone.llm.components import connected_components
from tickertone.llm.spreading import (
    HOT_ROWS,
    TILE_COLUMNS,
    HotKeys,
    with_running_total,
    tiled,
)
from tickertone.llm.storage import store, temporary_tables


@settings(database=None, deadline=None)
@given(st.lists(st.text(" \n\x1faé"), min_size=1))
def test_words_do_not_cross_text_boundaries(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [text.encode().split() for text in texts]
    _, starts = words.windows(2)
    assert list(words.phrases(starts, starts + 2)) == [
        b" ".join(pair) for tokens in actual for pair in zip(tokens, tokens[1:])
    ]


def test_with_arrow_columns_preserves_row_alignment_and_other_columns(spark):
    sizes = [3, SLICE_BYTES + 5, 0, SLICE_BYTES // 2, SLICE_BYTES // 2, 1]
    df = make_df(spark, {"size": "int"}, [(size,) for size in sizes]).coalesce(1)
    df = df.selectExpr(
        "repeat('x', size) AS text", "size AS `odd.name`", "'clash' AS Length"
    )
    result = with_arrow_columns(
        df,
        [to_valid_text("text")],
        lambda: lambda texts: [pc.utf8_length(texts)],
        {"length": "int"},
    )
    assert collect_tuples(result.drop("text")) == [(size, size) for size in sizes]
    assert get_executed_plan(result.filter("length > 1")).count("ArrowEvalPython") == 1


def test_temporary_tables_are_deleted_and_stored_results_persist(spark):
    with temporary_tables(spark) as materialize:
        temp_df = materialize(spark.range(3))
        stored_df = store(temp_df)
    assert not any(Path(urlparse(file).path).exists() for file in temp_df.inputFiles())
    assert stored_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_salted_hot_key_join_matches_regular_join(spark):
    df = spark.range(6 * HOT_ROWS).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    hot_keys = HotKeys.among(df.groupBy("key").count(), ["key"], "count")
    assert (len(hot_keys.hashes), hot_keys.salts) == (1, 3)
    lookup_df = spark.range(4).selectExpr("id AS key", "-id AS value")
    joined = hot_keys.join(df, lookup_df, ["key"], ["id"], "left")
    assert sorted(collect_tuples(joined)) == sorted(
        collect_tuples(df.join(lookup_df, "key", "left"))
    )


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark, keep):
    df = spark.range(130).selectExpr("id", "if(id < 120, 0, id) AS key")
    left, right = tiled(df.filter("id % 2 = 0"), df, "id", 20, keep)
    assert right.groupBy(*TILE_COLUMNS).count().agg(F.max("count")).first()[0] < 40
    pairs = collect_tuples(
        left.join(right.withColumnRenamed("id", "other"), TILE_COLUMNS), "id", "other"
    )
    assert sorted(pairs) == [
        (a, b)
        for a in range(0, 130, 2)
        for b in range(130)
        if a == b or max(a, b) < 120
    ]


def test_running_totals_continue_across_ranges(spark, keep):
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS series", "xxhash64(id DIV 4) AS position", "id % 7 AS amount"
    )
    actual = sorted(
        collect_tuples(
            with_running_total(df, 2, ["id"], keep),
            "series",
            "position",
            "id",
            "amount",
            "before",
        )
    )
    for series in (actual[:150], actual[150:]):
        assert [row[4] for row in series] == list(
            accumulate((row[3] for row in series[:-1]), initial=0)
        )


def test_connected_components_with_sorted_chain_hub_and_random_edges(spark, keep):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(30)] + [
        (9999, leaf) for leaf in range(1000, 1000 + 2 * HOT_ROWS)
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(80)]
    graph = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [*edges, *edges[:5], (77, 77), (3, None)]
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(collect_tuples(connected_components(graph, keep))) == sorted(
        expected.items()
    )
    assert connected_components(graph.limit(0), keep).isEmpty()
