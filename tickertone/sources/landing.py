"""Landing zone that stores each run's records as immutable, replayable NDJSON.

A run lands at ``<source>/<date>/<source>_<run_id>``, called a *delivery*. Spark writes each delivery as a folder of
part files, so a large run is distributed across tasks. A single ``.json`` file is also read as a delivery.
"""

import posixpath
import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.json_records import with_parsed_json
from tickertone.functions.text import has_text
from tickertone.functions.times import format_run_id, run_id_to_timestamp, run_id_to_iso
from tickertone.operators.frames import create_empty_df
from tickertone.operators.joins import broadcast_if_small
from tickertone.runtime import default_setting, materialize
from tickertone.schemas import (
    FILE_LINEAGE,
    LANDED,
    LANDING_LINE,
    RECORDS,
    RUN_OUTCOME,
    SOURCES,
)
from tickertone.sources.files import (
    HadoopFolder,
    escape_glob,
    estimate_scan_tasks,
    limit_files_per_task,
)
from tickertone.sources.table import LoadTable

READ_ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}
"""File stream options. By default, Spark skips files more than a week older than the latest file it has seen."""

DAYS_PER_LISTING = 64

_DELIVERY_RUN_ID_PATTERN = r"_(\d{8}T\d{6}Z)(?:\.json)?$"
_DELIVERY_PATH_PATTERN = rf"\A({'|'.join(SOURCES)})/[^/._][^/]*/[^/._][^/]*\z"

# The last three segments of the delivery path, extracted from the URL of each line's input file.
_SOURCE_FILE_EXPR = """
    url_decode(replace(
        if(startswith(_metadata.file_name, 'part-'),
           substring_index(substring_index(_metadata.file_path, '/', -4), '/', 3),
           substring_index(_metadata.file_path, '/', -3)),
        '+', '%2B'))
"""
# Restored part files encode their original modification time in the file name, after an "@".
_MODIFIED_AT_EXPR = """
    if(startswith(_metadata.file_name, 'part-') AND contains(_metadata.file_name, '@'),
       timestamp_micros(try_cast(substring_index(_metadata.file_name, '@', -1) AS bigint)),
       _metadata.file_modification_time)
"""
_LINE_EXPRS = (
    "value AS line_text",
    f"{_SOURCE_FILE_EXPR} AS _source_file",
    f"{_MODIFIED_AT_EXPR} AS _file_modified_at",
)


class RunAlreadyLandedError(FileExistsError):
    """Raised when writing a run that has already landed. Landed runs are never overwritten."""


def extract_run_id(path: Column) -> Column:
    """Extract the run ID from a delivery path, or an empty string if it has none."""
    return F.regexp_extract(path, _DELIVERY_RUN_ID_PATTERN, 1)


def stamp(records: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set ``_ingested_at`` to ``now``, defaulting to the run start time encoded in ``_run_id``.

    Records whose run ID is not a valid UTC timestamp belong to no run and are dropped.
    """
    run_id = F.col("_run_id")
    ingested_at = (
        run_id_to_iso(run_id) if now is None else F.lit(now.astimezone(UTC).isoformat())
    )
    return records.filter(F.isnotnull(run_id_to_timestamp(run_id))).withColumn(
        "_ingested_at", ingested_at
    )


class LandingZone:
    """Reads and writes deliveries under ``root``, which must be on a file system with atomic folder renames."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, root)
        self.run_log = LoadTable(
            self._folder, "_log/runs", RUN_OUTCOME, dated_by="run_id"
        )

    def deliveries(self, source: str, min_run_id: str = "") -> list[str]:
        """Return a source's sorted delivery paths relative to the root, optionally starting at ``min_run_id``."""
        return [
            path
            for batch in self.listings(source)
            for path in batch
            if _parse_run_id(path) >= min_run_id
        ]

    def listings(self, source: str) -> Iterator[list[str]]:
        """Yield a source's delivery paths in batches of :data:`DAYS_PER_LISTING` date folders."""
        days = [
            escape_glob(posixpath.basename(folder))
            for folder in self._folder.glob(f"{source}/[^._]*")
        ]
        for start in range(0, len(days), DAYS_PER_LISTING):
            yield self._folder.glob(
                f"{source}/{{{','.join(days[start : start + DAYS_PER_LISTING])}}}/[^._]*"
            )

    def read(
        self,
        source: str,
        deliveries: Sequence[str] | None = None,
        fields: Sequence[str] = (),
    ) -> DataFrame:
        """Read records from the given deliveries (default: all), with ``_source_file`` and ``_file_modified_at``.

        Each non-blank line produces a row, with all fields null if it is not a well-formed JSON object. Pass
        ``fields`` to parse only the required fields.
        """
        return parse_landed_records(self.lines(source, deliveries), source, fields)

    def read_stream(self, source: str) -> DataFrame:
        """Stream deliveries as they arrive, regardless of file age, with the same schema as :meth:`read`."""
        self._folder.make(source)
        reader = self.spark.readStream.options(**READ_ALL_FILES_OPTIONS)
        return parse_landed_records(
            _select_non_blank_lines(reader.text(escape_glob(self._folder / source))),
            source,
        )

    def lines(self, source: str, deliveries: Sequence[str] | None = None) -> DataFrame:
        """Read non-blank lines from the given deliveries (default: all) as ``line_text``, with file lineage."""
        deliveries = self.deliveries(source) if deliveries is None else deliveries
        if not deliveries:
            return create_empty_df(self.spark, {"line_text": "string"} | FILE_LINEAGE)
        text_df = self._text(deliveries)
        return _select_non_blank_lines(text_df).coalesce(
            estimate_scan_tasks(text_df, len(deliveries))
        )

    def archive(self) -> DataFrame:
        """Return all lines, including blank ones, numbered per delivery in the format :meth:`restore` expects."""
        deliveries = [
            delivery for source in SOURCES for delivery in self.deliveries(source)
        ]
        if not deliveries:
            return create_empty_df(self.spark, LANDING_LINE)
        # Each task numbers the lines of its own block, so the window only processes per-block aggregates.
        position_exprs = (
            "struct(_metadata.file_name, _metadata.file_block_start) AS block",
            "monotonically_increasing_id() id",
        )
        lines_df = materialize(
            self._text(deliveries).selectExpr(*_LINE_EXPRS, *position_exprs)
        )
        preceding_lines_sql = (
            "sum(lines) OVER (PARTITION BY _source_file ORDER BY block) - lines"
        )
        blocks_df = (
            lines_df.groupBy("_source_file", "block")
            .agg(
                *aliased_exprs(
                    lines="count(*)",
                    first_id="min(id)",
                    modified="max(_file_modified_at)",
                )
            )
            .withColumn("offset", F.expr(f"{preceding_lines_sql} - first_id + 1"))
            .withColumn(
                "modified", F.expr("max(modified) OVER (PARTITION BY _source_file)")
            )
        )
        joined_df = lines_df.join(
            broadcast_if_small(blocks_df), ["_source_file", "block"]
        )
        return joined_df.selectExpr(
            "_source_file", "modified", "id + offset", "line_text"
        ).toDF(*LANDING_LINE)

    def write_run(
        self, source: str, records: DataFrame, now: datetime | None = None
    ) -> str | None:
        """Write ``records`` as a new run starting at ``now``. Returns its path, or None if there are no records."""
        now = now or datetime.now(UTC)
        deliveries = self.write_runs(
            source, records.withColumn("_run_id", F.lit(format_run_id(now))), now
        )
        return deliveries[0] if deliveries else None

    def write_runs(
        self,
        source: str,
        records: DataFrame,
        now: datetime | None = None,
        is_by_run: bool = False,
    ) -> list[str]:
        """Add ``_ingested_at`` and write any number of runs in one Spark job. Returns the new delivery paths.

        Each run is written atomically. If any run has already landed, none is written. Set ``is_by_run`` when the
        records are already partitioned by run to skip the shuffle that keeps the file count low.
        """
        timestamped_df = stamp(
            records.selectExpr(*RECORDS[source], "_run_id", "_run_id AS run"), now
        )
        sorted_df = (
            timestamped_df if is_by_run else timestamped_df.hint("rebalance", "run")
        ).sortWithinPartitions("run")
        with limit_files_per_task(self.spark), self._folder.staging() as staging:
            staged_folders = self._folder.write_groups(
                f"{staging}/runs", sorted_df, "run", "json"
            )
            for delivery in chain.from_iterable(self.listings(source)):
                if _parse_run_id(delivery) in staged_folders:
                    raise RunAlreadyLandedError(self._folder / delivery)
            moves = {
                folder: _build_delivery_path(source, run_id, now)
                for run_id, folder in sorted(staged_folders.items())
            }
            self._folder.move_all(moves)
        return list(moves.values())

    def restore(self, lines: DataFrame) -> None:
        """Restore deliveries from archived landing lines, preserving their modification times.

        Each is restored at its original path as a folder of part files, so large ones can be written in parallel.
        """
        sorted_df = (
            lines.filter(F.col("file_path").rlike(_DELIVERY_PATH_PATTERN))
            .selectExpr(
                "concat(unix_micros(file_modified_at), '@', file_path) AS file",
                "line_no",
                "line_text",
            )
            .hint("rebalance", "file")
            .sortWithinPartitions("file", "line_no")
        )
        with limit_files_per_task(self.spark), self._folder.staging() as staging:
            staged_folders = self._folder.write_groups(
                f"{staging}/files", sorted_df.drop("line_no"), "file", "text"
            )
            mtimes, moves = {}, {}
            for file_key, folder in staged_folders.items():
                mtimes[folder], _, moves[folder] = file_key.partition("@")
            folder_by_part = {
                part: posixpath.dirname(part)
                for part in self._folder.glob(f"{staging}/files/*/part-*")
            }
            part_renames = {
                part: f"{part}@{mtimes[folder]}"
                for part, folder in folder_by_part.items()
                if folder in moves
            }
            self._folder.move_all(part_renames)
            self._folder.move_all(moves)

    def _text(self, deliveries: Sequence[str]) -> DataFrame:
        paths = [escape_glob(self._folder / delivery) for delivery in deliveries]
        # Cap file listing parallelism; Spark would otherwise launch one task per delivery.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_setting(
            self.spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ):
            return self.spark.read.text(paths, recursiveFileLookup=True)


def _parse_run_id(delivery: str) -> str:
    match = re.search(_DELIVERY_RUN_ID_PATTERN, delivery)
    return match[1] if match else ""


def _build_delivery_path(source: str, run_id: str, now: datetime | None) -> str:
    partition_date = (
        datetime.fromisoformat(run_id) if now is None else now.astimezone(UTC)
    ).date()
    return f"{source}/{partition_date}/{source}_{run_id}"


def _select_non_blank_lines(df: DataFrame) -> DataFrame:
    return df.filter(has_text(F.col("value"))).selectExpr(*_LINE_EXPRS)


def parse_landed_records(
    lines: DataFrame, source: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse :meth:`LandingZone.lines` output with the source's fixed schema, optionally pruned to ``fields``."""
    schema = {name: LANDED[source][name] for name in fields or LANDED[source]}
    return with_parsed_json(lines, "record", F.col("line_text"), schema).select(
        "record.*", *FILE_LINEAGE
    )
