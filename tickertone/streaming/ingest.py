"""Append-only streaming ingestion: landing files into bronze, and feed responses into article rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators.frames import create_df_from_strings
from tickertone.operators.joins import broadcast_if_small
from tickertone.operators.sentiment import Lexicon
from tickertone.plans.bronze import find_unloaded_deliveries
from tickertone.plans.extract import build_news_rows, get_valid_runs
from tickertone.sources.feeds import parse_feed_documents, explode_feed_entries
from tickertone.sources.landing import LandingZone, stamp
from tickertone.sources.markets import build_search_terms
from tickertone.sources.warehouse import EXTRACTED_NEWS, Warehouse
from tickertone.streaming.batches import start_foreach_batch


def stream_bronze(
    landing_zone: LandingZone,
    warehouse: Warehouse,
    source: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each of the source's landing files to bronze exactly once, as it arrives.

    Files already loaded into bronze are skipped, so the stream can take over from batch loads. Each micro-batch
    is checked only against the loads that cover its dates, regardless of how much history the table holds.
    """

    def append_new_files(batch_df: DataFrame) -> None:
        # Safe to collect: the stream already tracks at least this many file paths for the batch.
        batch_files = [
            path for (path,) in batch_df.select("_source_file").distinct().collect()
        ]
        table = warehouse.bronze(source)
        new_files = find_unloaded_deliveries(table, batch_files)
        if len(new_files) < len(batch_files):
            batch_df = batch_df.join(
                create_df_from_strings(
                    batch_df.sparkSession, "_source_file", new_files
                ),
                "_source_file",
                "left_semi",
            )
        if new_files:
            table.append(
                batch_df.withColumn("_loaded_at", F.current_timestamp()), new_files
            )

    return start_foreach_batch(
        landing_zone.read_stream(source),
        append_new_files,
        checkpoint_path,
        trigger_interval,
    )


def stream_news_rows(
    feed_payloads_df: DataFrame,
    market_payloads_df: DataFrame,
    lexicon: Lexicon,
    warehouse: Warehouse,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse, clean, score and tag a stream of feed responses, and append the rows to ``extracted_news``.

    Responses whose rows are already in the table are skipped, so redelivery does not create duplicates.
    """
    search_terms_df = broadcast_if_small(
        build_search_terms(get_valid_runs(market_payloads_df))
    )

    def append_articles(batch_df: DataFrame) -> None:
        table = warehouse.table(EXTRACTED_NEWS)
        days = [
            day
            for (day,) in batch_df.selectExpr("left(run_id, 8)").distinct().collect()
        ]
        if table.exists:
            existing_keys_df = (
                table.read_around(days)
                .selectExpr("_run_id AS run_id", "feed")
                .distinct()
            )
            batch_df = batch_df.join(
                broadcast_if_small(existing_keys_df), ["run_id", "feed"], "left_anti"
            )
        table.append(
            stamp(
                build_news_rows(
                    explode_feed_entries(parse_feed_documents(batch_df)),
                    search_terms_df,
                    lexicon,
                )
            ),
            days,
        )

    return start_foreach_batch(
        feed_payloads_df, append_articles, checkpoint_path, trigger_interval
    )
