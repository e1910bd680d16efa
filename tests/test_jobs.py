"""End-to-end job tests on small hand-written inputs: failures, quality gates, late corrections and interruptions."""

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_df,
    collect_dicts,
    collect_tuples,
)
from tickertone import cli
from tickertone.operators.joins import BROADCAST_LIMIT_SETTING
from tickertone.plans import build, incremental
from tickertone.plans.bronze import load_bronze
from tickertone.plans.extract import StoredResponses, extract
from tickertone.plans.silver import SILVER_SPECS, SilverTableSpec
from tickertone.runtime import default_setting
from tickertone.schemas import MARKET_RESPONSE, RECORDS
from tickertone.sources.dataset import read_input
from tickertone.sources.warehouse import (
    ARTICLES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    POSTS,
    SNAPSHOTS,
    Warehouse,
)

QUOTES = json.dumps([{"id": "arvo", "name": "Arvo", "symbol": "arv"}])


def noon(day):
    return f"2026-01-{day:02}T12:00:00Z"


def quote(day, price, coin_id="arvo", name="Arvo"):
    return {
        "coin_id": coin_id,
        "name": name,
        "current_price": price,
        "last_updated": noon(day),
        "_source_file": "a",
    }


def write_landing_run(zone, source, day, records):
    zone.write_run(
        source,
        make_df(zone.spark, RECORDS[source], records),
        datetime(2026, 2, day, tzinfo=UTC),
    )


def test_extraction_isolates_failures_and_resumes(spark, zone):
    first_run = "20260115T000000Z"
    second_run = "20260115T060000Z"
    failed = extract(
        StoredResponses(make_df(spark, MARKET_RESPONSE, [(first_run, 200, QUOTES)])),
        None,
        zone,
    )
    assert set(failed.errors) == {"news", "posts"}
    assert failed.failed_runs == {"news": 1, "posts": 1}
    assert not failed.succeeded

    responses = StoredResponses(
        make_df(
            spark,
            MARKET_RESPONSE,
            [(first_run, 200, "[{}, {}]"), (second_run, 200, "[{}, {}]")],
        )
    )
    resumed = extract(responses, None, zone, ["markets"])
    assert resumed.succeeded
    report = collect_tuples(
        resumed.report(), "run_id", "outcome", "records", "run_failures"
    )
    skipped = [(run_id, "skipped", 0, 0) for run_id in (first_run, second_run)] * 2
    assert sorted(report) == sorted(
        [(first_run, "landed", 1, 0), (second_run, "landed", 2, 0), *skipped]
    )


def test_run_already_in_bronze_is_not_landed_again(spark, zone, warehouse):
    run_id = "20260115T000000Z"
    path = "markets/2026-01-15/markets_20260115T000000Z.json"
    warehouse.bronze("markets").append(
        make_bronze_df(spark, "markets", [{"_source_file": path}] * 3)
    )
    responses = StoredResponses(
        make_df(spark, MARKET_RESPONSE, [(run_id, 200, QUOTES)])
    )
    report = (
        extract(responses, None, zone, ["markets"], warehouse)
        .report()
        .filter("source_name = 'markets'")
    )
    assert zone.deliveries("markets") == []
    assert collect_tuples(report, "outcome", "records", "landing_path") == [
        ("landed", 3, path)
    ]


def test_extraction_rejects_unknown_sources(zone):
    with pytest.raises(ValueError, match="'tweets' is not a source"):
        extract(StoredResponses(None), None, zone, ["news", "tweets"])


def test_failed_quality_check_skips_only_downstream_tables(spark, warehouse):
    warehouse.bronze("markets").append(
        make_bronze_df(spark, "markets", [quote(1, 10.0)])
    )
    passing_build = build.build_with_quality_gates(warehouse, with_posts=False)
    assert passing_build.passed and POSTS not in passing_build.outcomes

    warehouse.bronze("markets").append(
        make_bronze_df(spark, "markets", [quote(2, -1.0)])
    )
    failing_build = build.build_with_quality_gates(warehouse, with_posts=False)
    assert not failing_build.passed
    assert failing_build.outcomes[SNAPSHOTS] == build.QualityGateOutcome(
        "failed", table_rows=2, failed_checks=1
    )
    assert [
        failing_build.outcomes[name].outcome for name in (COINS, COIN_DAYS, FEED_DAYS)
    ] == ["skipped", "skipped", "passed"]
    assert collect_tuples(warehouse.read(COIN_DAYS), "close_price_usd") == [(10.0,)]


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    def merge(*observations):
        rows = [
            {"article_id": article_id, "_ingested_at": noon(day)}
            for article_id, day in observations
        ]
        files_before = set(warehouse.read(ARTICLES).inputFiles())
        SILVER_SPECS["news"].merge(
            warehouse.table(ARTICLES), make_bronze_df(spark, "news", rows)
        )
        return {
            file.split("day=")[1][:10]
            for file in files_before ^ set(warehouse.read(ARTICLES).inputFiles())
        }

    merge(("kept", 6), ("moved", 13))
    assert merge(("kept", 27), ("new", 27)) == {"2026-01-27"}
    assert merge(("moved", 1)) == {"2026-01-01", "2026-01-13"}
    merge(("moved", 1))
    stored = sorted(
        (row["article_id"], row["event_at"].day)
        for row in collect_dicts(warehouse.read(ARTICLES))
    )
    assert stored == [("kept", 6), ("moved", 1), ("new", 27)]


def test_restatement_propagates_beyond_changed_dates_after_interruption(
    zone, warehouse, stop_after
):
    history = [
        quote(day, price)
        for day, price in {1: 5.0, 2: 10.0, 13: 20.0, 20: 30.0, 21: 60.0}.items()
    ]
    write_landing_run(
        zone,
        "markets",
        1,
        [*history, quote(1, 1.0, "elan", "Old"), quote(2, 2.0, "elan", "Old")],
    )
    write_landing_run(
        zone, "posts", 1, [{"post_id": "p", "coin_id": "arvo", "created_utc": noon(14)}]
    )
    build.rebuild_tables(zone, warehouse)
    write_landing_run(
        zone, "markets", 2, [quote(13, 15.0), quote(13, 4.0, "elan", "New")]
    )
    write_landing_run(
        zone, "posts", 2, [{"post_id": "p", "coin_id": "arvo", "created_utc": noon(13)}]
    )

    # Interrupt after writing two bronze tables, two silver tables, the dimension and the change set, before the fact table.
    with stop_after(6):
        incremental.update_tables(zone, warehouse)
    changes = incremental.update_tables(zone, warehouse)
    assert sorted(
        collect_tuples(
            changes,
            "coin_id",
            "market_date",
            "name",
            "price_change_pct_1d",
            "change_type",
        )
    ) == [
        ("arvo", date(2026, 1, 13), "Arvo", 0.5, "updated"),
        ("arvo", date(2026, 1, 14), "Arvo", None, "deleted"),
        ("arvo", date(2026, 1, 20), "Arvo", 1.0, "updated"),
        ("elan", date(2026, 1, 1), "New", None, "updated"),
        ("elan", date(2026, 1, 2), "New", 1.0, "updated"),
        ("elan", date(2026, 1, 13), "New", 1.0, "inserted"),
    ]

    incremental.apply_coin_day_changes(warehouse.table(COIN_DAYS), changes)
    updated = {
        name: collect_dicts(warehouse.read(name).drop("_built_at"))
        for name in (COINS, COIN_DAYS)
    }
    build.rebuild_tables(zone, warehouse, full_refresh=True)
    for name, rows in updated.items():
        assert_same_rows(rows, warehouse.read(name).drop("_built_at"))


def test_update_respects_with_posts_flag_and_is_otherwise_noop(zone, warehouse):
    def update_and_get_post_counts(with_posts):
        incremental.update_tables(zone, warehouse, with_posts)
        return collect_tuples(warehouse.read(COIN_DAYS), "reddit_posts")

    write_landing_run(zone, "markets", 1, [quote(1, 5.0)])
    write_landing_run(
        zone, "posts", 1, [{"post_id": "p", "coin_id": "arvo", "created_utc": noon(1)}]
    )
    assert [update_and_get_post_counts(flag) for flag in (True, False, True)] == [
        [(1,)],
        [(0,)],
        [(1,)],
    ]
    files = [warehouse.read(name).inputFiles() for name in build.INPUTS]
    assert incremental.update_tables(zone, warehouse).isEmpty()
    assert [warehouse.read(name).inputFiles() for name in build.INPUTS] == files


def test_refresh_builds_when_market_payloads_are_unreadable(
    spark, zone, warehouse, tmp_path
):
    write_landing_run(zone, "markets", 1, [quote(1, 5.0)])
    write_landing_run(
        zone, "posts", 1, [{"post_id": "p", "coin_id": "arvo", "created_utc": noon(1)}]
    )
    (tmp_path / "market_payloads.parquet").write_text("made-up damage")
    responses = StoredResponses(read_input(spark, str(tmp_path), "market_payloads"))
    result = build.refresh(responses, None, zone, warehouse, ["news"])
    assert set(result.runs.errors) == {"news"}
    summary = [
        ("markets", 0, 0, 0, 1, 1),
        ("news", 0, 0, 0, 1, 0),
        ("posts", 0, 0, 0, 1, 1),
    ]
    assert sorted(collect_tuples(result.summary())) == summary


def test_extraction_reports_only_new_runs(spark, zone):
    payloads = [
        ("20260115T000000Z", 503, None),
        ("20260115T060000Z", 200, QUOTES),
        ("20260115T120000Z", 200, "{"),
    ]

    def extract_and_report(run_count):
        extraction = extract(
            StoredResponses(make_df(spark, MARKET_RESPONSE, payloads[:run_count])),
            None,
            zone,
            ["markets"],
        )
        report = extraction.report_new_runs(zone.run_log)
        return report.succeeded, collect_tuples(report.outcomes, "outcome", "records")

    expected = [
        (False, [("aborted", 0)]),
        (True, [("landed", 1)]),
        (True, []),
        (False, [("aborted", 0)]),
    ]
    assert [extract_and_report(run_count) for run_count in (1, 2, 2, 3)] == expected


def test_published_tables_reflect_rebuilds_in_other_sessions(spark, zone, warehouse):
    build.rebuild_tables(zone, warehouse)
    assert (
        cli.main(
            [
                "publish",
                "--warehouse",
                warehouse.root,
                "--schemas",
                "made_up_1",
                "made_up_2",
                "made_up_3",
            ]
        )
        == 0
    )
    other_session = spark.newSession()
    query = "SELECT market_date, close_price_usd FROM made_up_3.fct_coin_daily"
    assert other_session.sql(query).isEmpty()
    write_landing_run(zone, "markets", 1, [quote(1, 5.0)])
    build.rebuild_tables(zone, warehouse)
    assert collect_tuples(other_session.sql(query)) == [(date(2026, 1, 1), 5.0)]


def test_cli_runs_pipeline_end_to_end(spark, odd_tables, tmp_path, capsys):
    landing_args, warehouse_args = (
        ["--" + name, str(tmp_path / name)] for name in ("landing", "warehouse")
    )
    extract_args = [
        "extract",
        "--inputs",
        odd_tables.folder,
        *landing_args,
        "--sources",
        "markets",
        "news",
        "--recover-feeds",
    ]
    assert cli.main(extract_args) == 1, "some stored runs are unusable"
    assert cli.main(extract_args) == 0, "they have been reported"
    cli.main(["update", *landing_args, *warehouse_args, "--without-posts"])
    assert (
        cli.main(
            [
                "sql",
                *warehouse_args,
                "SELECT concat(count(*), ' checks') FROM quality_report",
            ]
        )
        == 0
    )
    assert cli.main(["report", *warehouse_args]) == 0
    stdout = capsys.readouterr().out
    assert "20 checks" in stdout and "next_day_change_pct" in stdout

    warehouse = Warehouse(spark, warehouse_args[1])
    expected = odd_tables.stated(
        FEED_DAYS, raw_news=collect_dicts(warehouse.bronze("news").read())
    )
    assert_same_rows(warehouse.read(FEED_DAYS), expected)


def test_cli_exit_code_reflects_success_or_failure(zone, warehouse, tmp_path, capsys):
    storage_args = [
        "--landing",
        str(tmp_path / "landing zone"),
        "--warehouse",
        warehouse.root,
    ]
    write_landing_run(zone, "markets", 1, [quote(1, -1.0)])
    assert cli.main(["faults", *storage_args]) == 0
    (
        tmp_path / "landing zone/markets/2026-02-01/markets_20260201T060000Z.json"
    ).write_text("made-up broken line")
    assert cli.main(["faults", *storage_args]) == 1
    assert (
        cli.main(
            ["ingest", *storage_args, "--checkpoints", str(tmp_path / "checkpoints")]
        )
        == 0
    )
    assert cli.main(["gated-build", *storage_args, "--without-posts"]) == 1
    assert (
        cli.main(
            [
                "sql",
                *storage_args[2:],
                "--output",
                str(tmp_path / "export"),
                "SELECT * FROM raw_markets",
            ]
        )
        == 0
    )
    assert zone.spark.read.parquet(str(tmp_path / "export")).count() == 2
    assert "malformed" in capsys.readouterr().out


@pytest.mark.parametrize(("broadcast_limit", "ranked_rows"), [("1000", 2), ("0", 51)])
def test_merge_deduplicates_only_matching_keys_within_broadcast_limit(
    spark, warehouse, monkeypatch, broadcast_limit, ranked_rows
):
    def make_quotes_df(coins, price, day):
        values = {
            "current_price": price,
            "last_updated": noon(5),
            "_ingested_at": noon(day),
        }
        return make_bronze_df(
            spark, "markets", [values | {"coin_id": f"coin{coin}"} for coin in coins]
        )

    spec = SILVER_SPECS["markets"]
    table = warehouse.table(SNAPSHOTS)
    ranked_counts = []
    deduplicate = SilverTableSpec.deduplicate
    spec.merge(table, make_quotes_df(range(50), 1.0, 5))
    monkeypatch.setattr(
        SilverTableSpec,
        "deduplicate",
        lambda *args: ranked_counts.append(args[1].count()) or deduplicate(*args),
    )
    with default_setting(spark, BROADCAST_LIMIT_SETTING, broadcast_limit):
        spec.merge(table, make_quotes_df([7], 2.0, 6))
    assert ranked_counts == [ranked_rows]
    expected = [(f"coin{coin}", 2.0 if coin == 7 else 1.0) for coin in range(50)]
    assert sorted(collect_tuples(table.read(), "coin_id", "price_usd")) == sorted(
        expected
    )


def test_refresh_preserves_unchanged_silver_partitions_and_matches_full_build(
    spark, zone, warehouse
):
    def refresh(day, quotes):
        write_landing_run(zone, "markets", day, quotes)
        build.refresh(
            StoredResponses(make_df(spark, MARKET_RESPONSE, [])),
            None,
            zone,
            warehouse,
            ["markets"],
            False,
        )
        return warehouse.table(SNAPSHOTS).read_days({"2026-01-01"}).inputFiles()

    initial_files = refresh(1, [quote(1, 5.0), quote(2, 10.0)])
    assert (
        initial_files
        and refresh(2, [quote(2, 15.0), quote(3, 30.0, name="New")]) == initial_files
    )
    refreshed = {
        name: collect_dicts(warehouse.read(name).drop("_built_at"))
        for name in (SNAPSHOTS, COINS, COIN_DAYS)
    }
    build.rebuild_tables(zone, warehouse, with_posts=False)
    for name, rows in refreshed.items():
        assert_same_rows(rows, warehouse.read(name).drop("_built_at"))


def test_report_counts_loaded_records_without_rereading_landing_files(
    spark, zone, warehouse, monkeypatch
):
    payloads = [
        ("20260115T000000Z", 200, "[{}, {}]"),
        ("20260115T060000Z", 200, QUOTES),
    ]
    extraction = extract(
        StoredResponses(make_df(spark, MARKET_RESPONSE, payloads)),
        None,
        zone,
        ["markets"],
        warehouse,
    )
    load_bronze(zone, warehouse, "markets")
    monkeypatch.setattr(zone, "_text", None)
    outcomes = extraction.report_new_runs(zone.run_log).outcomes
    assert sorted(collect_tuples(outcomes, "run_id", "records")) == [
        (payloads[0][0], 2),
        (payloads[1][0], 1),
    ]
