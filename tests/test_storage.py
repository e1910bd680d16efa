"""Tests for tables, the landing zone and the bronze load: atomic writes, immutability and crash recovery."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_df,
    get_executed_plan,
    collect_tuples,
)
from tickertone.plans.bronze import load_bronze, summarize_loaded_files
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import default_setting
from tickertone.schemas import ARTICLE_RECORD, LANDED, LANDING_LINE
from tickertone.sources.files import HadoopFolder
from tickertone.sources.landing import LandingZone, RunAlreadyLandedError
from tickertone.sources.table import NULL_PARTITION, DayTable, Table
from tickertone.sources.warehouse import SNAPSHOTS

NOW = datetime(2026, 9, 27, 10, tzinfo=UTC)
DAILY_SCHEMA = {"day": "date", "value": "int"}


def articles(spark, *ids):
    return make_df(spark, ARTICLE_RECORD, [(article_id,) for article_id in ids])


def snapshot_files(folder):
    return {
        path: path.read_bytes()
        for path in Path(folder).rglob("[!.]*")
        if path.is_file()
    }


@pytest.fixture
def daily(spark, tmp_path):
    table = DayTable(
        HadoopFolder(spark, str(tmp_path / "odd [name]")),
        "daily",
        DAILY_SCHEMA,
        time_column="day",
    )
    table.replace(
        make_df(
            spark,
            DAILY_SCHEMA,
            [(date(1969, 12, 31), 1), (date(2026, 1, 5), 2), (None, 3)],
        )
    )
    return table


def overwrite_sample_partitions(table):
    updates_df = make_df(
        table.spark, DAILY_SCHEMA, [(date(2026, 1, 5), 4), (date(2026, 1, 11), 5)]
    )
    table.replace_days(updates_df, {"2026-01-05", "2026-01-11", NULL_PARTITION})


def test_replace_days_overwrites_only_target_partitions(daily):
    untouched_files = daily.read_days({"1969-12-31"}).inputFiles()
    overwrite_sample_partitions(daily)
    assert sorted(collect_tuples(daily.read())) == [
        (date(1969, 12, 31), 1),
        (date(2026, 1, 5), 4),
        (date(2026, 1, 11), 5),
    ]
    assert daily.days == {"1969-12-31", "2026-01-05", "2026-01-11"}
    assert daily.read_days({"1969-12-31"}).inputFiles() == untouched_files


@pytest.mark.parametrize("finished_renames", range(6))
def test_partition_overwrite_is_atomic_when_any_rename_fails(
    daily, monkeypatch, finished_renames
):
    rename_counter = count()
    original_move = HadoopFolder.move

    def move_or_fail(*args):
        if next(rename_counter) >= finished_renames:
            raise OSError("made-up stop")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(HadoopFolder, "move", move_or_fail)
        overwrite_sample_partitions(daily)
    daily.settle()
    assert sorted(value for _, value in collect_tuples(daily.read())) == (
        [1, 4, 5] if finished_renames else [1, 2, 3]
    )


def test_table_is_readable_as_plain_parquet_and_supports_partition_pruning(
    spark, tmp_path
):
    table = DayTable(
        HadoopFolder(spark, str(tmp_path)), "daily", DAILY_SCHEMA, time_column="day"
    )
    for rows in (
        [(date(2026, 1, 4), 1)],
        [],
        [(date(2026, 1, 5), 2), (date(2026, 1, 6), 3)],
    ):
        table.replace(make_df(spark, DAILY_SCHEMA, rows))
        assert (
            sorted(collect_tuples(spark.read.parquet(table.path), *DAILY_SCHEMA))
            == rows
        )
    assert re.search(
        r"PartitionFilters: \[[^\]]*2026-01-05",
        get_executed_plan(table.read().filter("day = '2026-01-05'")),
    )
    table.replace_days(make_df(spark, DAILY_SCHEMA, []), table.days)
    assert spark.read.parquet(table.path).isEmpty()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(HadoopFolder(spark, str(tmp_path)), "plain", DAILY_SCHEMA)
    table.replace(make_df(spark, DAILY_SCHEMA, [(None, 1)]))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("made-up failure").cast("int")
            )
        )
    assert collect_tuples(table.read()) == [(None, 1)]


def test_landed_run_round_trips_with_ingestion_metadata(spark, zone, tmp_path):
    record = dict.fromkeys(ARTICLE_RECORD) | {
        "title": 'Ünï "🚀"\r\n \\',
        "summary": "",
        "sentiment_compound": 1e-300,
    }
    path = zone.write_run("news", make_df(spark, ARTICLE_RECORD, [record]), NOW)
    expected = record | {
        "_run_id": "20260927T100000Z",
        "_ingested_at": "2026-09-27T10:00:00+00:00",
    }
    assert path == "news/2026-09-27/news_20260927T100000Z"
    assert [json.loads(content) for content in snapshot_files(tmp_path).values()] == [
        expected
    ]
    assert_same_rows(
        zone.read("news").drop("_file_modified_at"), [expected | {"_source_file": path}]
    )


def test_landed_run_is_immutable(spark, zone, tmp_path):
    assert zone.write_run("news", articles(spark), NOW) is None
    assert not snapshot_files(tmp_path)
    zone.write_run("news", articles(spark, "first"), NOW)
    before = snapshot_files(tmp_path)
    with pytest.raises(RunAlreadyLandedError):
        zone.write_run("news", articles(spark, "second"), NOW)
    assert snapshot_files(tmp_path) == before


def test_restore_splits_large_file_into_parts_under_original_path(
    spark, zone, tmp_path
):
    path = "news/2026-09-27/news_20260927T100000Z.json"
    lines = [(path, NOW, i, json.dumps({"article_id": str(i)})) for i in range(2000)]
    invalid_path_lines = [
        ("news/../../escape.json", NOW, 1, "{}"),
        ("other/2026-09-27/other.json", NOW, 1, "{}"),
    ]
    with default_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4KB"
    ):
        zone.restore(make_df(spark, LANDING_LINE, lines + invalid_path_lines))
    assert {file.parent.name for file in snapshot_files(tmp_path)} == {Path(path).name}
    assert len(snapshot_files(tmp_path)) > 1
    actual = collect_tuples(
        zone.read("news"), "article_id", "_source_file", "_file_modified_at"
    )
    assert sorted(actual) == sorted((str(i), path, NOW) for i in range(2000))


def test_restore_then_archive_round_trips(spark, zone, tmp_path):
    files = [
        (
            "news/2026-09-27/news_20260927T100000Z.json",
            NOW.replace(microsecond=123_000),
        ),
        (
            "news/2026-09-27/news_20260927T160000Z.json",
            NOW.replace(microsecond=123_456),
        ),
        ("posts/2026-09-27/made up+name%.json", NOW),
    ]
    lines_df = make_df(
        spark,
        LANDING_LINE,
        [(*file, i, "é" * (i % 7)) for file in files for i in range(1, 400)],
    )
    zone.restore(lines_df)
    with default_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        assert_same_rows(zone.archive(), lines_df)
    assert all((tmp_path / "landing zone" / path).is_dir() for path, _ in files)


def test_long_history_is_listed_and_loaded_in_date_batches(
    spark, zone, warehouse, monkeypatch
):
    monkeypatch.setattr("tickertone.sources.landing.DAYS_PER_LISTING", 2)
    monkeypatch.setattr("tickertone.sources.files.PATHS_PER_CALL", 3)
    paths = [
        f"news/{day}/{name}.json"
        for day in ("2026-09-27", "2026-09-28", "made,up {day}")
        for name in "ab"
    ]
    zone.restore(make_df(spark, LANDING_LINE, [(path, NOW, 1, "{}") for path in paths]))
    assert list(zone.listings("news")) == [paths[:4], paths[4:]]
    assert load_bronze(zone, warehouse, "news") and not load_bronze(
        zone, warehouse, "news"
    )
    assert sorted(collect_tuples(warehouse.bronze("news").read(), "_source_file")) == [
        (path,) for path in paths
    ]


def test_source_without_files_is_empty(zone, warehouse):
    assert zone.read("posts").columns[: len(LANDED["posts"])] == list(LANDED["posts"])
    assert not load_bronze(zone, warehouse, "posts")
    assert warehouse.bronze("posts").read().isEmpty()


@pytest.mark.parametrize("finished_writes", [0, 1])
def test_interrupted_load_resumes_without_repair(
    spark, zone, warehouse, stop_after, finished_writes
):
    paths = [
        zone.write_run("news", articles(spark, "a", None), NOW + timedelta(hours=hours))
        for hours in (0, 6)
    ]
    with stop_after(finished_writes):
        load_bronze(zone, warehouse, "news", deliveries_per_write=1)
    assert warehouse.bronze("news").read().count() == 2 * finished_writes

    assert load_bronze(zone, warehouse, "news")
    assert not load_bronze(zone, warehouse, "news")
    counts = collect_tuples(
        summarize_loaded_files(warehouse), "_source_file", "bronze_rows", "keyed_rows"
    )
    assert sorted(counts) == [(path, 2, 1) for path in paths]


def test_bronze_load_compacts_small_files(spark, zone, warehouse, tmp_path):
    day_dir = tmp_path / "landing zone/news/2026-01-05"
    day_dir.mkdir(parents=True)
    for i in range(400):
        (day_dir / f"news_{i}.json").write_text(json.dumps({"article_id": str(i)}))
    load_bronze(zone, warehouse, "news")
    bronze_df = warehouse.bronze("news").read()
    assert sorted(
        int(article_id) for (article_id,) in collect_tuples(bronze_df, "article_id")
    ) == list(range(400))
    assert len(bronze_df.inputFiles()) <= spark.sparkContext.defaultParallelism


def test_reading_selected_fields_prunes_columns_and_keeps_all_rows(spark, zone):
    zone.write_run("news", articles(spark, "a", "a", None), NOW)
    metadata_df = zone.read("news", fields=["_run_id", "_ingested_at"])
    assert "article_id" not in get_executed_plan(metadata_df)
    assert (
        collect_tuples(metadata_df)
        == collect_tuples(zone.read("news"), *metadata_df.columns)
        and metadata_df.count() == 3
    )


def test_move_on_mounted_folder_preserves_checksums_and_bypasses_jvm(
    spark, tmp_path, monkeypatch
):
    folder = HadoopFolder(spark, str(tmp_path / "odd %20 [name]"))
    folder.create_text("run/part", "line")
    folder.make("taken")
    monkeypatch.setattr(folder, "_fs", None)
    folder.move("run/part", "run/dated")
    folder.move("run", "landed")
    with pytest.raises(FileExistsError):
        folder.move("landed", "taken")
    assert {path.name for path in (tmp_path / "odd %20 [name]/landed").iterdir()} == {
        "dated",
        ".dated.crc",
    }


def test_all_table_types_use_zstd_compression(spark, daily, warehouse, tmp_path):
    warehouse.store("plain", daily.read())
    warehouse.bronze("news").append(
        make_bronze_df(spark, "news", [{"article_id": "a"}])
    )
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_mounted_write_creates_one_file_per_run_and_matches_remote_write(
    spark, tmp_path
):
    run_ids = [f"20260927T10{minute:02}00Z" for minute in range(5)]
    rows = [
        {
            "article_id": f'é"\n{i}',
            "sentiment_compound": i / 7,
            "_run_id": run_ids[i % 5],
        }
        for i in range(60)
    ]
    outputs = {}
    for name in ("mounted", "remote"):
        zone = LandingZone(spark, str(tmp_path / name))
        if name == "remote":
            zone._folder._mount = None
        with default_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
        ):
            paths = zone.write_runs("news", make_df(spark, LANDED["news"], rows))
        assert paths == [f"news/2026-09-27/news_{run_id}" for run_id in run_ids]
        files = snapshot_files(tmp_path / name).items()
        outputs[name] = sorted(
            (file.parent.name, file.suffix, sorted(content.split(b"\n")))
            for file, content in files
        )
    assert outputs["mounted"] == outputs["remote"]
    assert sum(path.is_file() for path in (tmp_path / "mounted").rglob("*")) == len(
        run_ids
    )


def test_multi_task_run_is_written_atomically(spark, zone, tmp_path):
    def make_records(id_expr):
        ids_df = spark.range(0, 40, 1, 4).selectExpr(
            f"{id_expr} AS article_id", "'20260927T100000Z' AS _run_id"
        )
        return ids_df.withColumns(
            {
                name: F.lit(None).cast(ARTICLE_RECORD[name])
                for name in [*ARTICLE_RECORD][1:]
            }
        )

    with pytest.raises(Exception, match="made-up failure"):
        zone.write_runs(
            "news",
            make_records("if(id = 39, raise_error('made-up failure'), string(id))"),
            is_by_run=True,
        )
    assert zone.deliveries("news") == []
    (path,) = zone.write_runs("news", make_records("string(id)"), is_by_run=True)
    assert len(snapshot_files(tmp_path / "landing zone" / path)) == 4
    assert sorted(
        int(article_id)
        for (article_id,) in collect_tuples(zone.read("news"), "article_id")
    ) == list(range(40))


def test_tables_avoid_int96_timestamps_and_dictionary_encoded_doubles(
    spark, warehouse, tmp_path
):
    quotes = [
        {"coin_id": f"coin{i}", "current_price": 1.5, "last_updated": NOW.isoformat()}
        for i in range(400)
    ]
    warehouse.bronze("markets").append(make_bronze_df(spark, "markets", quotes))
    snapshots_df = warehouse.store(
        SNAPSHOTS, SILVER_SPECS["markets"].build(warehouse.bronze("markets").read())
    )
    assert set(
        collect_tuples(
            warehouse.store("plain", snapshots_df), "price_usd", "last_updated_at"
        )
    ) == {(1.5, NOW)}
    footers = [pq.read_metadata(path) for path in tmp_path.rglob("part-*.parquet")]
    columns = [
        footer.row_group(0).column(i)
        for footer in footers
        if footer.num_rows
        for i in range(footer.num_columns)
    ]
    assert "INT96" not in {column.physical_type for column in columns}
    assert {
        column.has_dictionary_page
        for column in columns
        if column.physical_type == "DOUBLE"
    } == {False}
