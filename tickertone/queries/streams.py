"""Queries that replay the inputs through a streaming job, stopping and resuming it between batches."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.times import run_id_to_timestamp
from tickertone.operators.frames import union_by_name
from tickertone.queries.workspace import Workspace
from tickertone.runtime import run_concurrently
from tickertone.schemas import RECORD_ID, SOURCES
from tickertone.sources.warehouse import (
    ARTICLES,
    COIN_DAYS,
    DAILY_POSTS,
    DAILY_PRICES,
    EXTRACTED_NEWS,
)
from tickertone.streaming import ingest, tables
from tickertone.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    StreamJob,
    replay,
    assign_replay_batch,
)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into empty bronze tables and return each row's source file, IDs and run metadata."""
    workspace = Workspace(spark, data_dir)
    zone = workspace.zone
    warehouse = workspace.warehouse
    lines_df = workspace.read("landing_lines")

    def ingest_new_files(source: str) -> None:
        ingest.stream_bronze(
            zone, warehouse, source, f"{workspace.folder}/checkpoints/{source}"
        ).awaitTermination()

    batch_col = assign_replay_batch(lines_df, F.col("file_modified_at"))
    for batch_index in range(DEFAULT_NUM_BATCHES):
        zone.restore(lines_df.filter(batch_col == batch_index))
        run_concurrently(spark, ingest_new_files, SOURCES)
    return union_by_name(
        warehouse.bronze(source)
        .read()
        .selectExpr(
            f"'{source}' AS source_name",
            "_source_file",
            f"{RECORD_ID[source]} AS record_id",
            "coin_id",
            "_run_id",
            "_ingested_at",
        )
        for source in SOURCES
    )


def stream_extract_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, score and tag a stream of feed responses, and return the stored article rows."""
    workspace = Workspace(spark, data_dir)
    replay(
        {"feeds": workspace.read("feed_payloads")},
        run_id_to_timestamp(F.col("run_id")),
        lambda streams, checkpoint: ingest.stream_news_rows(
            streams["feeds"],
            workspace.read("market_payloads"),
            workspace.lexicon,
            workspace.warehouse,
            checkpoint,
        ),
        f"{workspace.folder}/replay",
    )
    return workspace.warehouse.read(EXTRACTED_NEWS)


def stream_first_seen_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the silver news table from a stream of bronze rows."""
    workspace = Workspace(spark, data_dir)
    _replay_bronze(
        workspace,
        ["news"],
        lambda streams, checkpoint: tables.stream_silver(
            streams["news"], workspace.warehouse, "news", checkpoint
        ),
    )
    return workspace.warehouse.read(ARTICLES)


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each coin's daily close, price range and snapshot count from a stream of market rows."""
    return _stream_rollup(Workspace(spark, data_dir), DAILY_PRICES)


def stream_post_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each coin's daily forum totals as posts are re-ingested with new scores."""
    return _stream_rollup(Workspace(spark, data_dir), DAILY_POSTS)


def stream_coin_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily fact and coin dimension from three independent streams, and return the fact."""
    workspace = Workspace(spark, data_dir)
    _replay_bronze(
        workspace,
        SOURCES,
        lambda streams, checkpoint: tables.stream_coin_days(
            streams, workspace.warehouse, checkpoint
        ),
    )
    return workspace.warehouse.read(COIN_DAYS)


def _stream_rollup(workspace: Workspace, table_name: str) -> DataFrame:
    source, _ = tables.ROLLUPS[table_name]
    _replay_bronze(
        workspace,
        [source],
        lambda streams, checkpoint: tables.stream_rollup(
            streams[source], workspace.warehouse, table_name, checkpoint
        ),
    )
    return workspace.warehouse.read(table_name)


def _replay_bronze(
    workspace: Workspace, sources: Iterable[str], start_stream: StreamJob
) -> None:
    bronze_dfs = {
        source: workspace.bronze(source).drop("selftext", "url") for source in sources
    }
    replay(bronze_dfs, F.col("_loaded_at"), start_stream, f"{workspace.folder}/replay")
