"""Helpers to materialize intermediate tables in shared storage and broadcast tokenizer vocabulary files."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tickertone.runtime import default_setting, scratch_folder, get_checkpoint_dir
from tickertone.sources.files import HadoopFolder

Materializer = Callable[[DataFrame], DataFrame]

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

# Rows can be megabytes wide, so check the page size frequently and keep row groups small.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage so that it is computed once and survives executor loss."""
    return _write(df, scratch_folder(df.sparkSession, "result"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`store` that writes to a new staging directory, which is deleted on exit."""
    checkpoint_dir = HadoopFolder(spark, get_checkpoint_dir(spark))
    with checkpoint_dir.staging() as folder:
        yield lambda df: _write(df, checkpoint_dir / f"{folder}/{uuid.uuid4().hex}")


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted when their job ends rather than on garbage collection."""
    return default_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a tokenizer file. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is larger than {MAX_VOCABULARY_BYTES} bytes")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with eager_shuffle_cleanup(spark):
        df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
