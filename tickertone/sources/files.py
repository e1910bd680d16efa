"""Utilities for listing and moving files and managing small control files on any Spark-supported file system."""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.runtime import default_setting

BACKUP_NAME = "_replaced"
"""Subfolder for timestamped backups of overwritten data. A retention job may expire anything in it."""

PARALLEL_MOVES = 16
PATHS_PER_CALL = 10_000

BYTES_PER_TASK = 64 * 1024 * 1024
FILES_PER_TASK = 2_000

_KEEP_NULL_FIELDS_OPTIONS = {"ignoreNullFields": "false"}


def limit_files_per_task(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit AQE coalescing to spread small files across tasks, since per-file overhead dominates."""
    return default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32KB"
    )


def estimate_scan_tasks(df: DataFrame, num_files: int) -> int:
    """Estimate the number of tasks for a scan from its size and file count.

    Spark counts every file as at least 4 MB, so many small files produce many tasks, each writing a small file.
    """
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // BYTES_PER_TASK + num_files // FILES_PER_TASK,
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that ``path`` matches literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


class HadoopFolder:
    """A folder on a Hadoop file system. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._jvm = spark, spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path = (
            self._fs.makeQualified(self._hadoop_path(path)).toString().rstrip("/")
        )
        self._mount = (
            self.path.removeprefix("file:") if self.path.startswith("file:") else None
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a Hadoop glob pattern."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch each batch of paths as one string, "{first,second}", to avoid several JVM calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        root = paths[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        matches = []
        for start in range(0, len(paths), PATHS_PER_CALL):
            batch = paths[start : start + PATHS_PER_CALL]
            serialized_paths = getattr(
                self._jvm, "org.apache.commons.lang3.ArrayUtils"
            ).toString(batch)
            matches += f",{serialized_paths[1:-1]}".split(f",{root}/")[1:]
        return sorted(matches)

    def move(self, name: str, target: str) -> None:
        """Move a file or folder into an existing folder. Raises ``FileExistsError`` if the target exists."""
        if self._mount:
            return _rename(
                Path(f"{self._mount}/{name}"), Path(f"{self._mount}/{target}")
            )
        destination = self._locate(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._locate(name), destination):
            raise OSError(f"could not move {self / name} to {self / target}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Create parent folders, then :meth:`move` each path to its target, in parallel on remote file systems."""
        for parent in set(map(posixpath.dirname, targets.values())):
            self.make(parent)
        moves = list(targets.items())
        num_workers = 1 if self._mount else PARALLEL_MOVES
        batches = [
            moves[offset::num_workers] for offset in range(min(len(moves), num_workers))
        ]
        with ThreadPoolExecutor(num_workers) as pool:
            list(pool.map(lambda batch: [self.move(*move) for move in batch], batches))

    def set_aside(self, names: Collection[str]) -> None:
        """Move files or folders into a timestamped backup folder under :data:`BACKUP_NAME`."""
        backup_folder = (
            f"{BACKUP_NAME}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
        )
        self.move_all({name: f"{backup_folder}/{name}" for name in names})

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def write_groups(
        self, name: str, df: DataFrame, key: str, file_format: Literal["json", "text"]
    ) -> dict[str, str]:
        """Write one line per row under ``name``, partitioned by ``key``. Returns the subfolder for each key value.

        ``key`` must be a non-null string column, and ``df`` must be sorted by it within partitions. Failed tasks may
        leave additional subfolders behind, so ``name`` should be inside a :meth:`staging` folder.
        """
        if not self._mount:
            df.write.partitionBy(key).save(
                self / name,
                file_format,
                compression="none",
                **_KEEP_NULL_FIELDS_OPTIONS,
            )
            return {
                unquote(folder.rpartition("=")[2]): folder
                for folder in self.glob(f"{name}/{key}=*")
            }
        value_cols = df.drop(key).columns
        line = (
            F.to_json(F.struct(*value_cols), _KEEP_NULL_FIELDS_OPTIONS)
            if file_format == "json"
            else F.concat_ws("", *value_cols)
        )
        lines_df = df.select(
            F.col(key).alias("key"),
            F.concat(line, F.lit("\n")).cast("binary").alias("line"),
        )
        self.make(name)
        folders: dict[str, str] = {}
        for value, folder, part_file in _write_parts(
            lines_df,
            f"{self._mount}/{name}",
            "json" if file_format == "json" else "txt",
        ):
            if folders.setdefault(value, f"{name}/{folder}") != f"{name}/{folder}":
                self.move(
                    f"{name}/{folder}/{part_file}", f"{folders[value]}/{part_file}"
                )
        return folders

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new hidden staging subfolder, and delete it with any remaining contents on exit."""
        name = f"_staging/{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self / name)


def _write_parts(
    lines: DataFrame, root: str, extension: str
) -> list[tuple[str, str, str]]:
    """Write one part file per task and key under the mounted ``root``. Returns (key, subfolder, file name) rows.

    Without its native library, Hadoop spawns a ``chmod`` process for every local folder, file and checksum, which
    costs far more than writing a small file. Each task attempt has its own subfolders, and only those of successful
    attempts are returned.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, folders = uuid.uuid4().hex, {}
        part_file = (
            f"part-{TaskContext.get().partitionId():05d}-{attempt_id}.{extension}"
        )
        for batch in batches:
            groups = pc.run_end_encode(batch["key"])
            end_offsets = groups.run_ends.to_pylist()
            for key, start, end in zip(
                groups.values.to_pylist(), [0, *end_offsets], end_offsets
            ):
                if key not in folders:
                    folders[key] = f"{attempt_id}-{len(folders)}"
                    Path(root, folders[key]).mkdir()
                with Path(root, folders[key], part_file).open("ab") as file:
                    file.write(
                        b"".join(
                            batch["line"][start:end].to_numpy(zero_copy_only=False)
                        )
                    )
        if folders:
            yield pa.record_batch(
                {
                    "key": [*folders],
                    "folder": [*folders.values()],
                    "part": [part_file] * len(folders),
                }
            )

    return lines.mapInArrow(
        write_partition, "key string, folder string, part string"
    ).collect()


def _rename(path: Path, target: Path) -> None:
    """Rename a path on a mounted file system, avoiding JVM calls that would cost far more than the rename itself.

    A file's Hadoop checksum (``.crc``) sidecar is moved with it.
    """
    if target.exists():
        raise FileExistsError(f"file:{target}")
    path.rename(target)
    if target.is_file() and (checksum := path.with_name(f".{path.name}.crc")).exists():
        checksum.replace(target.with_name(f".{target.name}.crc"))
