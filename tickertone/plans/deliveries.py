"""Track the runs each source has delivered. Older ones may be gone from the landing zone and exist only in bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.operators.frames import (
    create_empty_df,
    union_by_name,
    create_df_from_strings,
)
from tickertone.runtime import materialize
from tickertone.sources.landing import LandingZone, extract_run_id
from tickertone.sources.warehouse import Warehouse


class DeliveryTracker:
    """Tracks one source's deliveries: those currently in ``zone`` and those in ``warehouse`` at initialization."""

    def __init__(
        self, source: str, zone: LandingZone, warehouse: Warehouse | None = None
    ):
        self._source, self._zone = source, zone
        self._loaded = create_empty_df(
            zone.spark, {"_source_file": "string", "count": "bigint"}
        )
        self._bronze = None if warehouse is None else warehouse.bronze(source)
        if self._bronze is not None:
            self._loads, self._loaded = self._bronze.loads, materialize(
                _count_rows_per_file(self._bronze.read())
            )

    def runs(self) -> DataFrame:
        """Return ``run_id``, ``source_name`` and ``landing_path`` per delivery; twice if in both zone and bronze."""
        landed_files = create_df_from_strings(
            self._zone.spark, "_source_file", self._zone.deliveries(self._source)
        )
        run_id = extract_run_id(F.col("_source_file")).alias("run_id")
        metadata_cols = aliased_exprs(
            source_name=f"'{self._source}'", landing_path="_source_file"
        )
        return landed_files.unionByName(self._loaded.drop("count")).select(
            run_id, *metadata_cols
        )

    def sizes(self, min_run_id: str) -> DataFrame:
        """Return the ``landing_path`` and number of ``records`` of each delivery.

        Files for runs before ``min_run_id`` are not read. Neither are files loaded into bronze since
        initialization: bronze has one row per record, so they are counted there.
        """
        paths_to_read = self._zone.deliveries(self._source, min_run_id)
        count_dfs = [self._loaded]
        if self._bronze is not None and (new_loads := self._bronze.loads - self._loads):
            count_dfs.append(
                new_counts := materialize(
                    _count_rows_per_file(self._bronze.read_loads(new_loads))
                )
            )
            landed_files = create_df_from_strings(
                self._zone.spark, "_source_file", paths_to_read
            )
            paths_to_read = [
                path
                for (path,) in landed_files.join(
                    new_counts, "_source_file", "left_anti"
                ).collect()
            ]
        count_dfs.append(
            _count_rows_per_file(self._zone.lines(self._source, paths_to_read))
        )
        return (
            union_by_name(count_dfs)
            .groupBy(*aliased_exprs(landing_path="_source_file"))
            .agg(*aliased_exprs(records="max(count)"))
        )


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    return df.groupBy("_source_file").count()
