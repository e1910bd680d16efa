"""Streaming jobs that incrementally update silver and gold tables from bronze rows, which may arrive out of order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.operators.frames import union_by_name
from tickertone.plans import gold
from tickertone.plans.incremental import restate_coin_days, update_coins, update_rollup
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import run_concurrently
from tickertone.schemas import select_sources
from tickertone.sources.warehouse import DAILY_POSTS, DAILY_PRICES, FEED_DAYS, Warehouse
from tickertone.streaming.batches import start_foreach_batch

# Daily aggregate tables derived from a single source.
ROLLUPS = {
    DAILY_PRICES: ("markets", gold.daily_prices),
    DAILY_POSTS: ("posts", gold.daily_posts),
    FEED_DAYS: ("news", gold.build_market_sentiment_fact),
}


def stream_silver(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    source: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge a stream of one source's bronze rows into its silver table."""
    return start_foreach_batch(
        bronze_df,
        lambda batch_df: _merge(warehouse, source, batch_df),
        checkpoint_path,
        trigger_interval,
    )


def stream_rollup(
    bronze_df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update one of the :data:`ROLLUPS` and its upstream silver table.

    Affected partitions are recomputed from silver rather than accumulated, so corrected rows are not double-counted.
    """
    source, aggregate_fn = ROLLUPS[table_name]

    def process_batch(batch_df: DataFrame) -> None:
        _merge(warehouse, source, batch_df)
        update_rollup(
            warehouse, table_name, SILVER_SPECS[source].table_name, aggregate_fn
        )

    return start_foreach_batch(
        bronze_df, process_batch, checkpoint_path, trigger_interval
    )


def stream_coin_days(
    streams: Mapping[str, DataFrame],
    warehouse: Warehouse,
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update silver, the coin dimension and the daily coin fact from one bronze stream per source.

    The streams are unioned into one query, so the fact table has a single writer. Each micro-batch contains the
    data available from each source; no stream waits for another.
    """
    sources = select_sources(streams)

    def process_batch(batch_df: DataFrame) -> None:
        def merge_source(source: str) -> None:
            _merge(warehouse, source, batch_df.filter(F.col("_stream") == source))
            if source == "markets":
                update_coins(warehouse)

        run_concurrently(
            warehouse.spark,
            merge_source,
            [source for (source,) in batch_df.select("_stream").distinct().collect()],
        )
        restate_coin_days(warehouse, with_posts="posts" in sources)

    unioned_df = union_by_name(
        streams[source].withColumn("_stream", F.lit(source)) for source in sources
    )
    return start_foreach_batch(
        unioned_df.drop("selftext", "url"),
        process_batch,
        checkpoint_path,
        trigger_interval,
    )


def _merge(warehouse: Warehouse, source: str, bronze_df: DataFrame) -> None:
    spec = SILVER_SPECS[source]
    spec.merge(warehouse.table(spec.table_name), bronze_df)
