"""Test that shards are balanced by bytes, tokens and rows, keep groups together and have contiguous slots."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_dicts, collect_tuples
from tickertone.llm.queries import SHARDS, balanced_shards, read_table
from tickertone.llm.sharding import assign_shards, pack_vectors, write_shards

DOCUMENT_SIZE_SCHEMA = {
    "doc_id": "bigint",
    "group": "string",
    "bytes": "bigint",
    "tokens": "bigint",
}


def loads(rows, *size_columns):
    """Assert that each shard's slots are contiguous from zero, then return per-shard size totals and row counts."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    sorted_shards = [shards[shard] for shard in sorted(shards)]
    return np.array(
        [
            [
                *(sum(row[column] for row in shard_rows) for column in size_columns),
                len(shard_rows),
            ]
            for shard_rows in sorted_shards
        ]
    )


@pytest.fixture(scope="module")
def sized_rows():
    """Return rows with long-tailed byte sizes and varying token-to-byte ratios."""
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(7, 1.1, 6000)
    return [
        (n, str(n), int(size), int(size * rng.uniform(0.15, 0.7)))
        for n, size in enumerate(sizes)
    ]


def test_pack_vectors_maximizes_dot_product_with_residual_capacity():
    vectors = np.array([[1.0, 0.0], [0.0, 3.0], [0.0, 2.0]])
    residual = np.array([[5.0, 2.0], [1.0, 4.0]])
    assert pack_vectors(vectors, residual).tolist() == [0, 1, 0]


def test_shards_are_balanced_and_independent_of_input_partitioning(spark, sized_rows):
    df = make_df(spark, DOCUMENT_SIZE_SCHEMA, sized_rows)
    assignments = collect_dicts(assign_shards(df, 5).orderBy("doc_id"))
    shard_loads = loads(assignments, "bytes", "tokens")
    assert len(shard_loads) == 5
    assert (
        np.ptp(shard_loads, axis=0) / shard_loads.mean(axis=0) < [0.01, 0.02, 0.05]
    ).all()
    assert (
        collect_dicts(assign_shards(df.repartition(7), 5).orderBy("doc_id"))
        == assignments
    )


def test_oversized_group_is_not_split_and_other_shards_are_balanced(spark, sized_rows):
    duplicates = [(-i, "copies", 2000, 800) for i in range(1, 3001)]
    assignments_df = assign_shards(
        make_df(spark, DOCUMENT_SIZE_SCHEMA, sized_rows + duplicates), 6
    )
    [(shard,)] = collect_tuples(
        assignments_df.filter(F.col("group") == "copies").select("shard").distinct()
    )
    shard_loads = loads(collect_dicts(assignments_df), "bytes")
    other_loads = np.delete(shard_loads, shard, axis=0)
    assert (
        shard_loads[shard, 1] == 3000
        and np.ptp(other_loads[:, 0]) < 0.01 * other_loads[:, 0].mean()
    )


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        *[(1, "a", 5, 5, "x", "y")] * 2,
        (None, None, None, -3, "x", "y"),
        (2, None, 9, 9, "x", "y"),
    ]
    rows = make_df(
        spark, DOCUMENT_SIZE_SCHEMA | {"shard": "string", "rows": "string"}, rows
    )
    assignments = collect_tuples(
        assign_shards(rows, 3).orderBy("shard", "slot"),
        "group",
        "rows",
        "shard",
        "slot",
    )
    assert assignments == [
        ("a", "y", 0, 0),
        ("a", "y", 0, 1),
        (None, "y", 1, 0),
        (None, "y", 1, 1),
    ]
    assert assign_shards(rows.limit(0), 3).isEmpty()


def test_report_assigns_every_document_to_a_shard(spark, corpus):
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in corpus["documents"]}
    report = collect_dicts(balanced_shards(spark, corpus.folder))
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sorted(
        collect_tuples(report, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == sorted(expected)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in report}) == len(
        set(texts.values())
    )
    assert len(loads(report)) == SHARDS


def test_writes_balanced_shards_for_larger_sample(spark, open_tables, tmp_path):
    sample = open_tables("sf0.01")
    folder = tmp_path / "shards"
    assignments_df = balanced_shards(spark, sample.folder)
    shard_loads = loads(collect_dicts(assignments_df), "size", "n_tokens")
    assert (
        np.ptp(shard_loads, axis=0)[:2] / shard_loads.mean(axis=0)[:2] < [0.05, 0.1]
    ).all()

    write_shards(
        read_table(spark, sample.folder, "documents"), assignments_df, str(folder)
    )
    for shard, (size, _, row_count) in enumerate(shard_loads):
        written = pq.read_table(folder / f"shard={shard}").to_pydict()
        assert written["slot"] == list(range(row_count))
        assert sum(len(text.encode()) + 16 for text in written["text"]) == size
