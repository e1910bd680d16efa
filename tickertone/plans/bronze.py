"""Bronze layer: append-only raw records from the landing zone, each tagged with its source file.

A file counts as loaded if its rows are in the table. Appends are atomic, so an interrupted load never
leaves a file partially loaded, and the next load picks up the remaining files.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import timestamp_or_now
from tickertone.operators.frames import union_by_name, create_df_from_strings
from tickertone.schemas import RECORD_ID, SOURCES
from tickertone.sources.landing import LandingZone, parse_landed_records
from tickertone.sources.table import LoadTable
from tickertone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DELIVERIES_PER_WRITE = 10_000
"""Batch size for appending a large backlog of deliveries, so an interruption loses at most one batch."""


def find_unloaded_deliveries(table: LoadTable, deliveries: Sequence[str]) -> list[str]:
    """Return the deliveries with no rows in the table, comparing only file names in the loads for their dates."""
    if not deliveries or not table.exists:
        return list(deliveries)
    loaded_files = table.read_around(deliveries).select("_source_file").distinct()
    landed_files = create_df_from_strings(table.spark, "_source_file", deliveries)
    return sorted(
        path
        for (path,) in landed_files.join(
            loaded_files, "_source_file", "left_anti"
        ).collect()
    )


def load_bronze(
    zone: LandingZone,
    warehouse: Warehouse,
    source: str,
    now: datetime | None = None,
    deliveries_per_write: int = DELIVERIES_PER_WRITE,
) -> bool:
    """Append the source's unloaded deliveries to bronze, regardless of age. Return whether any rows were added."""
    table = warehouse.bronze(source)
    has_new_rows = False
    for deliveries in zone.listings(source):
        unloaded = find_unloaded_deliveries(table, deliveries)
        for start in range(0, len(unloaded), deliveries_per_write):
            batch = unloaded[start : start + deliveries_per_write]
            lines = zone.lines(source, batch)
            if not lines.isEmpty():
                table.append(
                    parse_landed_records(lines, source).withColumn(
                        "_loaded_at", timestamp_or_now(now)
                    ),
                    batch,
                )
                log.info("%s: appended %d deliveries to bronze", source, len(batch))
                has_new_rows = True
    return has_new_rows


def refresh_bronze(
    zone: LandingZone, warehouse: Warehouse, source: str, now: datetime | None = None
) -> None:
    """Overwrite the source's bronze table with a full reload from the landing zone."""
    warehouse.bronze(source).replace(
        zone.read(source).withColumn("_loaded_at", timestamp_or_now(now))
    )


def summarize_loaded_files(warehouse: Warehouse) -> DataFrame:
    """Count the total rows and the rows with a non-null record ID for each file loaded into bronze."""
    return union_by_name(
        warehouse.bronze(source)
        .read()
        .groupBy(*aliased_exprs(source_name=f"'{source}'"), "_source_file")
        .agg(
            *aliased_exprs(
                _file_modified_at="max(_file_modified_at)",
                bronze_rows="count(*)",
                keyed_rows=f"count({RECORD_ID[source]})",
            )
        )
        for source in SOURCES
    )
