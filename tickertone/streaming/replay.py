"""Replay historical data through a streaming job to backfill its tables in batches of a manageable size."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertone.runtime import run_concurrently
from tickertone.sources.files import HadoopFolder
from tickertone.streaming.batches import read_parquet_stream

DEFAULT_NUM_BATCHES = 3

StreamJob = Callable[[dict[str, DataFrame], str], StreamingQuery]
"""A callable that starts a streaming query, given its input streams by name and its checkpoint path."""


def assign_replay_batch(
    df: DataFrame, arrival_time: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch index column that splits ``df`` into roughly equal batches by ``arrival_time``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.select(
            F.percentile_approx(F.unix_micros(arrival_time), quantiles, 100)
        ).first()[0]
        or []
    )
    return sum(
        (
            F.when(F.unix_micros(arrival_time) > bound, 1).otherwise(0)
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )


def replay(
    tables: Mapping[str, DataFrame],
    arrival_time: Column,
    start_job: StreamJob,
    path: str,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``tables`` in batches, staged under the new directory ``path``.

    After each batch is delivered, the job resumes from its checkpoint and processes the new files.
    """
    spark = next(iter(tables.values())).sparkSession
    folder = HadoopFolder(spark, path)

    def stage_batches(name: str) -> None:
        batched_df = tables[name].withColumn(
            "wave", assign_replay_batch(tables[name], arrival_time, num_batches)
        )
        batched_df.write.partitionBy("wave").parquet(folder / f"queued/{name}")

    run_concurrently(spark, stage_batches, tables)
    streams = {
        name: read_parquet_stream(
            spark, folder / f"inbox/{name}", dict(tables[name].dtypes)
        )
        for name in tables
    }
    for batch_index in range(num_batches):
        for name in tables:
            if folder.exists(f"queued/{name}/wave={batch_index}"):
                folder.move(
                    f"queued/{name}/wave={batch_index}", f"inbox/{name}/{batch_index}"
                )
        start_job(streams, folder / "checkpoint").awaitTermination()
