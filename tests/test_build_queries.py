"""Tests that full builds, merges and streams match the reference SQL for the same bronze rows."""

from datetime import UTC, date, datetime, time

import pytest

from tests import brute_force as brute
from tests.support import assert_same_rows, collect_dicts
from tickertone.plans.build import INPUTS
from tickertone.plans.silver import SILVER_SPECS
from tickertone.queries import layers, streams, workspace
from tickertone.schemas import RECORD_ID, SOURCES
from tickertone.sources.warehouse import LAYERS, LAYOUTS


def expected_bronze_tables(tables):
    return {
        f"raw_{source}": brute.bronze_after_load(tables, source) for source in SOURCES
    }


def test_medallion_build(spark, odd_tables):
    expected = odd_tables.stated("fct_coin_daily", **expected_bronze_tables(odd_tables))
    assert_same_rows(
        layers.medallion_build(spark, odd_tables.folder).drop("_built_at"), expected
    )


def test_build_without_posts(spark, odd_tables):
    expected = odd_tables.stated("fct_coin_daily", raw_posts=[])
    assert_same_rows(
        layers.build_without_posts(spark, odd_tables.folder).drop("_built_at"), expected
    )


def test_scheduled_refresh(spark, odd_tables):
    bronze = expected_bronze_tables(odd_tables)
    for source, rows in brute.extract_records(odd_tables).items():
        bronze[f"raw_{source}"] += rows
    expected = odd_tables.stated("fct_coin_daily", **bronze)
    assert_same_rows(
        layers.scheduled_refresh(spark, odd_tables.folder).drop("_built_at"), expected
    )


def test_gated_build(spark, odd_tables):
    report = odd_tables.stated("quality_report")
    expected = {}
    for name, inputs in INPUTS.items():
        expected[name] = {
            "table_name": name,
            "outcome": "skipped",
            "table_rows": None,
            "failed_checks": None,
        }
        if all(expected[table]["outcome"] == "passed" for table in inputs):
            failed = sum(
                check["failures"] > 0 for check in report if check["table_name"] == name
            )
            row_count = len(odd_tables.stated(name) if inputs else odd_tables[name])
            expected[name] |= {
                "outcome": "failed" if failed else "passed",
                "table_rows": row_count,
                "failed_checks": failed,
            }
    assert_same_rows(layers.gated_build(spark, odd_tables.folder), expected.values())


@pytest.mark.parametrize("source", SOURCES)
def test_silver_merge(spark, odd_tables, source):
    spec = SILVER_SPECS[source]
    before = odd_tables.stated(spec.table_name)
    after = odd_tables.stated(spec.table_name, **expected_bronze_tables(odd_tables))
    merged = getattr(layers, f"silver_{source}_merge")(spark, odd_tables.folder)
    assert_same_rows(merged, brute.diff_rows(before, after, spec.keys))


def test_gold_restatement(spark, odd_tables):
    before = odd_tables.stated("fct_coin_daily")
    after = odd_tables.stated("fct_coin_daily", **expected_bronze_tables(odd_tables))
    diff = brute.diff_rows(before, after, ["coin_id", "market_date"])
    expected = [row for row in diff if row["change_type"] != "unchanged"]
    assert_same_rows(layers.gold_restatement(spark, odd_tables.folder), expected)


def test_incremental_update_matches_full_build_for_all_derived_tables(
    spark, odd_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "scratch_folder", lambda *_: str(tmp_path))
    listing = collect_dicts(layers.incremental_update(spark, odd_tables.folder))
    bronze = expected_bronze_tables(odd_tables)
    for name in (*LAYERS["silver"], *LAYERS["gold"]):
        expected, (fields, time_column) = (
            odd_tables.stated(name, **bronze),
            LAYOUTS[name],
        )
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/warehouse/{name}")
            .select(*fields)
            .drop("_built_at"),
            expected,
        )
        times = (row[time_column or "first_seen_at"] for row in expected)
        times = [
            {"record_at": datetime.combine(ts, time(), UTC) if type(ts) is date else ts}
            for ts in times
        ]
        assert_same_rows(
            [
                brute.select_fields(row, ["record_at"])
                for row in listing
                if row["table_name"] == name
            ],
            times,
        )


def test_warehouse_catalog(spark, odd_tables):
    bronze = expected_bronze_tables(odd_tables)
    expected = []
    for layer, name in ((layer, name) for layer in LAYERS for name in LAYERS[layer]):
        rows = bronze[name] if name in bronze else odd_tables.stated(name, **bronze)
        for column, data_type in LAYOUTS[name][0].items():
            counts = {
                "table_rows": len(rows),
                "null_rows": sum(row.get(column, "the clock") is None for row in rows),
            }
            expected.append(
                {
                    "layer": layer,
                    "table_name": name,
                    "column_name": column,
                    "data_type": data_type,
                }
                | counts
            )
    assert_same_rows(layers.warehouse_catalog(spark, odd_tables.folder), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.stream_first_seen_news, "silver_news_articles"),
        (streams.stream_daily_prices, "daily_prices"),
        (streams.stream_post_engagement, "daily_posts"),
        (streams.stream_coin_daily, "fct_coin_daily"),
    ],
)
def test_stream_output_matches_batch_table(spark, odd_tables, query, table):
    assert_same_rows(
        query(spark, odd_tables.folder).drop("_built_at"), odd_tables.stated(table)
    )


def test_stream_extract_news(spark, odd_tables):
    assert_same_rows(
        streams.stream_extract_news(spark, odd_tables.folder),
        brute.extract_records(odd_tables)["news"],
    )


def test_stream_ingest(spark, odd_tables):
    expected = [
        {
            "source_name": source,
            "_source_file": row["_source_file"],
            "record_id": row[RECORD_ID[source]],
        }
        | brute.select_fields(row, ["coin_id", "_run_id", "_ingested_at"])
        for source in SOURCES
        for row in brute.parse_landing_lines(odd_tables["landing_lines"], source)
    ]
    assert_same_rows(streams.stream_ingest(spark, odd_tables.folder), expected)
