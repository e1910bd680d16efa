"""Spark session utilities for shared scratch space, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
"""Spark session configuration used by the CLI. None of these settings affect results."""

_session_lock = threading.Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_scoped_checkpoints: ContextVar[list[DataFrame] | None] = ContextVar(
    "own_checkpoints", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    with _session_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tickertone-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tickertone/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoints := _scoped_checkpoints.get()) is not None:
        checkpoints.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def checkpoint_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoint files that :func:`materialize` wrote inside the block."""
    checkpoints: list[DataFrame] = []
    token = _scoped_checkpoints.set(checkpoints)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for checkpointed_df in checkpoints:
            checkpoint_dir = (
                checkpointed_df._jdf.queryExecution()
                .logical()
                .rdd()
                .getCheckpointFile()
                .get()
            )
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job(item)`` for each item in a thread pool, so that independent Spark jobs share the cluster.

    Waits for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark tuning config unless the user has already set it. Contexts may overlap."""
    key = (spark, name)
    with _session_lock:
        use_default = key in _default_ref_counts or spark.conf.get(name, None) is None
        if use_default:
            _default_ref_counts[key] += 1
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _session_lock:
            if use_default:
                _default_ref_counts[key] -= 1
                if not _default_ref_counts[key]:
                    del _default_ref_counts[key]
                    spark.conf.unset(name)
