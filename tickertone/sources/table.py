"""Tables stored as plain Parquet directories, compatible with any Parquet reader.

Spark's built-in overwrite deletes before it writes, and its append can be interrupted between files. Here Spark writes
to a staging directory, which is then renamed into place. A job can therefore read the table it is overwriting, and a
failure never leaves partially written rows. Replaced data is archived, never deleted. Run one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import utc_day
from tickertone.operators.frames import create_empty_df
from tickertone.runtime import default_setting
from tickertone.schemas import Fields, to_ddl
from tickertone.sources.files import HadoopFolder, escape_glob, limit_files_per_task

ALL_PARTITIONS = "*"
"""Sentinel representing all partitions of a table."""

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Spark's partition value for rows whose time column is null."""

_DAY_PATTERN = "[0-9]{8}"
_PARALLEL_LISTING_THRESHOLD = "400"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Spark's default, INT96, is encoded and decoded as a byte string, and has no statistics for row group skipping.
_TIMESTAMP_MICROS_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


class Table:
    """A Parquet table at ``root/name``. ``before_commit`` receives the affected partitions before a write commits."""

    def __init__(
        self,
        root: HadoopFolder,
        name: str,
        fields: Fields,
        before_commit: Callable[[set[str]], None] = lambda _: None,
    ):
        self.spark = root.spark
        self.name = name
        self.fields = fields
        self.path = root / name
        self._root, self._announce = root, before_commit

    @property
    def exists(self) -> bool:
        return self._root.exists(self.name)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        return self._scan([self.name] if self.exists else [])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. It is absent between two renames, so a failure at that point forces a full rebuild."""
        with self._root.staging() as staging_dir:
            self._write(df.selectExpr(*self.fields), f"{staging_dir}/rows")
            self._announce({ALL_PARTITIONS})
            self._publish(f"{staging_dir}/rows", self.name)

    def _write(self, df: DataFrame, folder: str) -> None:
        self._save(df, folder)

    def _save(
        self, df: DataFrame, folder: str, partition_column: str | None = None
    ) -> None:
        # Measures have high cardinality, so Parquet would build a dictionary only to fall back to plain encoding.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name, dtype in self.fields.items()
            if dtype == "double"
        }
        with default_setting(self.spark, *_TIMESTAMP_MICROS_CONF):
            df.write.options(**_COMPRESSION_OPTIONS, **encoding_options).parquet(
                self._root / folder, partitionBy=partition_column
            )

    def _publish(self, staged_path: str, target_path: str) -> None:
        if self._root.exists(target_path):
            self._root.set_aside([target_path])
        self._root.move_all({staged_path: target_path})

    def _partitions(self, folder: str) -> set[str]:
        return {path.rpartition("=")[2] for path in self._root.glob(f"{folder}/*=*")}

    def _scan(self, folders: list[str]) -> DataFrame:
        """Read either the whole table or a list of sibling partition directories."""
        if not folders:
            return create_empty_df(self.spark, self.fields)
        reader = self.spark.read.schema(to_ddl(self.fields))
        if folders != [self.name]:
            reader.option("basePath", self._root / folders[0].rpartition("/")[0])
        conf_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
        with default_setting(self.spark, conf_key, _PARALLEL_LISTING_THRESHOLD):
            return reader.parquet(
                *(escape_glob(self._root / folder) for folder in folders)
            ).selectExpr(*self.fields)


class LoadTable(Table):
    """A table that appends each load as a partition named ``load=<first day>-<last day>-<id>``.

    The date range is parsed from the ``dated_by`` column, so lookups can prune loads that cannot contain a value.
    """

    def __init__(self, *args, dated_by: str):
        super().__init__(*args)
        self._dated_by = dated_by

    @property
    def loads(self) -> set[str]:
        return self._partitions(self.name)

    def read_loads(self, load_ids: Collection[str]) -> DataFrame:
        return self._scan(
            [
                f"{self.name}/load={load_id}"
                for load_id in sorted(self.loads.intersection(load_ids))
            ]
        )

    def read_around(self, values: Collection[str]) -> DataFrame:
        """Read the loads whose date range covers any of the given ``dated_by`` values."""
        days = set(map(_parse_day, values))
        date_ranges = {load_id: load_id.split("-") for load_id in self.loads}
        return self.read_loads(
            [
                load_id
                for load_id, bounds in date_ranges.items()
                if any(bounds[0] <= day <= bounds[1] for day in days)
            ]
        )

    def append(self, df: DataFrame, values: Collection[str] | None = None) -> None:
        """Append ``df`` with a single rename. Pass its ``dated_by`` values as ``values`` to avoid a scan."""
        with self._root.staging() as staging_dir:
            load_id = self._write(
                df.selectExpr(*self.fields), f"{staging_dir}/rows", values
            )
            self._announce({load_id})
            partition_suffix = f"/load={load_id}" if self.exists else ""
            self._publish(
                f"{staging_dir}/rows{partition_suffix}", self.name + partition_suffix
            )

    def _write(
        self, df: DataFrame, folder: str, values: Collection[str] | None = None
    ) -> str:
        self._save(df, f"{folder}/load")
        if not values:
            written_df = self.spark.read.schema(df.schema).parquet(
                escape_glob(self._root / f"{folder}/load")
            )
            day = F.regexp_extract(
                F.replace(self._dated_by, F.lit("-")), _DAY_PATTERN, 0
            )
            values = written_df.select(F.min(day), F.max(day)).first()
        load_id = f"{min(map(_parse_day, values))}-{max(map(_parse_day, values))}-{uuid.uuid4().hex}"
        self._root.move(f"{folder}/load", f"{folder}/load={load_id}")
        return load_id


class DayTable(Table):
    """A table partitioned by UTC date: on ``time_column`` if it is a date, otherwise on a derived ``day`` column."""

    def __init__(self, *args, time_column: str):
        super().__init__(*args)
        self.time_column = time_column
        self._partition = time_column if self.fields[time_column] == "date" else "day"
        self._pending = f"_pending_{self.name}"

    @property
    def day(self) -> Column:
        """A column expression for each row's partition value, as a string."""
        return F.coalesce(self._date.cast("string"), F.lit(NULL_PARTITION))

    @property
    def days(self) -> set[str]:
        return self._partitions(self.name)

    def days_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. With one value per date, the result stays small."""
        return {day for (day,) in df.select(self.day).distinct().collect()}

    def read_days(self, days: Collection[str]) -> DataFrame:
        return self._scan(self._folders(self.name, self.days.intersection(days)))

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Overwrite the ``days`` partitions with ``df``, whose rows must all belong to those partitions.

        A single rename commits the write. :meth:`settle` then swaps in the partitions one by one.
        """
        if not self.exists:
            self.replace(df)
        elif days:
            with self._root.staging() as staging_dir:
                staged_path = f"{staging_dir}/rows"
                self._write(
                    df.selectExpr(*self.fields),
                    staged_path,
                    is_whole=self.days <= set(days),
                )
                for empty_partition_path in self._folders(
                    staged_path, set(days) - self._partitions(staged_path)
                ):
                    self._root.make(empty_partition_path)
                self._announce(set(days))
                self._publish(staged_path, self._pending)
            self.settle()

    def settle(self) -> None:
        """Swap in any partitions still pending from the last committed write, including after a failure."""
        if not self._root.exists(self._pending):
            return
        self._root.set_aside(
            self._folders(self.name, self.days & self._partitions(self._pending))
        )
        non_empty_partitions = {
            file.split("/")[1]
            for file in self._root.glob(f"{self._pending}/*=*/part-*")
        }
        self._root.move_all(
            {
                f"{self._pending}/{partition}": f"{self.name}/{partition}"
                for partition in non_empty_partitions
            }
        )
        self._root.set_aside([self._pending])

    @property
    def _date(self) -> Column:
        return (
            F.col(self._partition)
            if self._partition == self.time_column
            else utc_day(F.col(self.time_column))
        )

    def _folders(self, parent: str, days: Collection[str]) -> list[str]:
        return [f"{parent}/{self._partition}={day}" for day in sorted(days)]

    def _write(self, df: DataFrame, folder: str, is_whole: bool = True) -> None:
        # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
        rebalanced_df = df.withColumn(self._partition, self._date).hint(
            "rebalance", self._partition
        )
        with limit_files_per_task(self.spark):
            self._save(rebalanced_df, folder, self._partition)
        if is_whole and not self._partitions(folder):
            # Other readers infer the schema from a data file, so even an empty table needs one.
            empty_df = create_empty_df(self.spark, self.fields).drop(self._partition)
            empty_df.write.parquet(
                self._root / self._folders(folder, [NULL_PARTITION])[0]
            )


def _parse_day(value: str | None) -> str:
    """Return the first date in a path or run ID as ``YYYYMMDD``, or an empty string if there is none."""
    match = re.search(_DAY_PATTERN, (value or "").replace("-", ""))
    return match[0] if match else ""
