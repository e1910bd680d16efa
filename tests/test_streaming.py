"""Streaming tests for cases a plain replay doesn't cover: out-of-order data, duplicates and interrupted batches."""

import json
import os
import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.odd_tables import LEXICON
from tests.support import make_arrow_table, assert_same_rows, make_df, collect_tuples
from tickertone.operators.sentiment import Lexicon
from tickertone.plans.bronze import load_bronze
from tickertone.schemas import (
    ARTICLE_RECORD,
    BRONZE,
    FEED_RESPONSE,
    LEXICON_ENTRY,
    MARKET_RESPONSE,
    SOURCES,
)
from tickertone.sources.table import Table
from tickertone.sources.warehouse import (
    COIN_DAYS,
    COINS,
    DAILY_POSTS,
    EXTRACTED_NEWS,
    Warehouse,
)
from tickertone.streaming.batches import read_parquet_stream
from tickertone.streaming.ingest import stream_bronze, stream_news_rows
from tickertone.streaming.tables import stream_coin_days, stream_rollup


class FileStreamSource:
    def __init__(self, spark, folder, fields):
        self.spark = spark
        self.folder = str(folder)
        self.fields = fields
        self.stream = read_parquet_stream(spark, self.folder, fields)

    def deliver(self, *rows):
        make_df(self.spark, self.fields, rows).write.mode("append").parquet(self.folder)


def test_newer_version_moves_post_to_new_date_despite_interrupted_batch(
    spark, warehouse, tmp_path, stop_after
):
    file_source = FileStreamSource(spark, tmp_path / "inbox", BRONZE["posts"])

    def make_post(created_day, ingested_day, score):
        timestamps = {
            "created_utc": f"2026-01-{created_day}T00:00:00Z",
            "_ingested_at": f"2026-01-{ingested_day}T00:00:00Z",
        }
        return {"post_id": "p", "coin_id": "arvo", "score": score} | timestamps

    def run_stream():
        stream_rollup(
            file_source.stream, warehouse, DAILY_POSTS, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return collect_tuples(
            warehouse.read(DAILY_POSTS), "market_date", "reddit_score"
        )

    file_source.deliver(make_post(created_day=10, ingested_day=21, score=50))
    assert run_stream() == [(date(2026, 1, 10), 50)]
    file_source.deliver(make_post(created_day=20, ingested_day=23, score=7))
    with stop_after(1):
        run_stream()
    file_source.deliver(make_post(created_day=10, ingested_day=22, score=99))
    assert run_stream() == [(date(2026, 1, 20), 7)]


def test_out_of_order_micro_batches_match_full_build(spark, odd_tables, tmp_path):
    """Batches after the initial bulk load are small, so most stored days fall between the updated ones."""
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    streams = {}
    for source in SOURCES:
        streams[source] = read_parquet_stream(
            spark, str(tmp_path / source), BRONZE[source], files_per_batch=1
        )
        rows = odd_tables[f"raw_{source}"]
        random.Random(5).shuffle(rows)
        for batch_number, batch in enumerate([rows[12:], rows[6:12], rows[:6]], 1):
            pq.write_table(
                make_arrow_table(BRONZE[source], batch),
                tmp_path / source / f"{batch_number}.parquet",
            )
            os.utime(
                tmp_path / source / f"{batch_number}.parquet",
                (batch_number, batch_number),
            )
    stream_coin_days(
        streams, warehouse, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert len(list(tmp_path.glob("checkpoint/commits/[0-9]"))) == 3
    for name in (COINS, COIN_DAYS):
        assert_same_rows(
            warehouse.read(name).drop("_built_at"), odd_tables.stated(name)
        )


def test_idle_sources_do_not_block_stream(spark, warehouse, tmp_path):
    file_sources = {
        source: FileStreamSource(spark, tmp_path / source, BRONZE[source])
        for source in SOURCES
    }
    file_sources["news"].deliver(
        {"article_id": "a", "coin_id": "arvo", "published_at": "2026-01-10T00:00:00Z"}
    )
    streams = {
        source: file_source.stream for source, file_source in file_sources.items()
    }
    stream_coin_days(
        streams, warehouse, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_tuples(
        warehouse.read(COIN_DAYS), "market_date", "news_articles"
    ) == [(date(2026, 1, 10), 1)]


def test_files_are_ingested_exactly_once_regardless_of_age(
    spark, zone, warehouse, tmp_path
):
    def land_run(day):
        return zone.write_run(
            "news",
            make_df(spark, ARTICLE_RECORD, [(str(day),)]),
            datetime(2026, 1, day, tzinfo=UTC),
        )

    def run_stream(checkpoint):
        stream_bronze(
            zone, warehouse, "news", str(tmp_path / checkpoint)
        ).awaitTermination()
        return sorted(collect_tuples(warehouse.bronze("news").read(), "article_id"))

    land_run(2)
    load_bronze(zone, warehouse, "news")
    land_run(3)
    assert run_stream("checkpoint") == [("2",), ("3",)]
    for part_file in tmp_path.glob(f"*/{land_run(1)}/part-*"):
        os.utime(part_file, (1, 1))
    assert (
        run_stream("checkpoint")
        == run_stream("checkpoint")
        == run_stream("another")
        == [("1",), ("2",), ("3",)]
    )


def test_micro_batch_skips_unrelated_partitions_and_leaks_no_rdd_checkpoints(
    spark, zone, warehouse, tmp_path, monkeypatch
):
    for day in ("2025-01-01", "2025-06-01", "2026-01-02", "2026-03-01"):
        warehouse.bronze("news").append(
            make_df(
                spark, BRONZE["news"], [{"_source_file": f"news/{day}/earlier.json"}]
            )
        )
    zone.write_run(
        "news",
        make_df(spark, ARTICLE_RECORD, [("a",)]),
        datetime(2026, 1, 2, tzinfo=UTC),
    )
    scanned = []
    original_scan = Table._scan
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, folders: scanned.extend(folders) or original_scan(table, folders),
    )
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    stream_bronze(
        zone, warehouse, "news", str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert [folder[:22] for folder in scanned] == ["raw_news/load=20260102"]
    assert set(checkpoint_dir.glob("*/rdd-*")) == checkpoints_before
    assert warehouse.bronze("news").read().count() == 5


def test_redelivered_responses_are_deduplicated(spark, warehouse, tmp_path):
    run_id = "20260115T000000Z"
    file_source = FileStreamSource(spark, tmp_path / "inbox", FEED_RESPONSE)
    quotes = json.dumps([{"id": "arvo", "name": "Arvo", "symbol": "a"}])
    markets_df = make_df(spark, MARKET_RESPONSE, [(run_id, 200, quotes)])
    lexicon = Lexicon(make_df(spark, LEXICON_ENTRY, LEXICON))
    document = (
        "<rss><channel>"
        + "<item><title>Arvo is good</title><link>x</link></item>" * 2
        + "</channel></rss>"
    )
    for feeds in (["wire", "wire"], ["wire", "ledger"]):
        file_source.deliver(*((run_id, feed, 200, document) for feed in feeds))
        stream_news_rows(
            file_source.stream,
            markets_df,
            lexicon,
            warehouse,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()
    actual = sorted(
        collect_tuples(
            warehouse.read(EXTRACTED_NEWS), "feed", "coin_id", "sentiment_label"
        )
    )
    assert (
        actual
        == [("ledger", "arvo", "positive")] * 2 + [("wire", "arvo", "positive")] * 2
    )
