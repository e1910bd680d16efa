"""Helpers for running a table update on each micro-batch of a stream.

The streaming jobs keep their state in warehouse tables, not in Spark's state store. Late-arriving rows must never be
dropped, which rules out a watermark, and without one the state store would grow to hold the entire history.
Every update is idempotent, so a batch that is replayed after a failure takes effect exactly once.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.runtime import checkpoint_scope
from tickertone.schemas import Fields, to_ddl
from tickertone.sources.files import HadoopFolder, escape_glob
from tickertone.sources.landing import READ_ALL_FILES_OPTIONS


def read_parquet_stream(
    spark: SparkSession, path: str, fields: Fields, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, creating the directory if needed.

    Set ``files_per_batch`` to split a backlog across multiple micro-batches.
    """
    folder = HadoopFolder(spark, path)
    folder.make("")
    options = READ_ALL_FILES_OPTIONS | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(to_ddl(fields))
        .options(**options)
        .parquet(escape_glob(folder.path))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` every ``trigger_interval``, such as "6 hours".

    Without an interval, the query processes all available data and stops.
    """

    def run_batch(batch_df: DataFrame, _: int) -> None:
        # Cache the batch because updates read it more than once.
        try:
            with checkpoint_scope(stream_df.sparkSession):
                process_batch(batch_df.persist())
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(run_batch)
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
