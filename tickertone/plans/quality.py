"""Data quality checks for warehouse tables, and quarantining of the silver rows that fail them."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from tickertone.operators.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    RowCheck,
    Unique,
    UniqueCombination,
    ValueBetween,
    count_failures,
    failed_columns,
)
from tickertone.operators.frames import union_by_name
from tickertone.operators.sentiment import LABELS
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import run_concurrently
from tickertone.schemas import RECORD_ID, SOURCES
from tickertone.sources.warehouse import (
    ARTICLES,
    BRONZE_TABLES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    LAYOUTS,
    POSTS,
    SNAPSHOTS,
    Warehouse,
)

log = logging.getLogger(__name__)

MAX_PLAUSIBLE_PRICE = 10_000_000

CHECKS: dict[str, list[Check]] = {
    **{name: [NotNull("_source_file")] for name in BRONZE_TABLES.values()},
    SNAPSHOTS: [
        UniqueCombination(("coin_id", "last_updated_at")),
        NotNull("coin_id"),
        NotNull("last_updated_at"),
        NotNull("price_usd"),
        ValueBetween("price_usd", 0, MAX_PLAUSIBLE_PRICE),
    ],
    ARTICLES: [
        UniqueCombination(("article_id", "coin_id")),
        NotNull("article_id"),
        NotNull("event_at"),
        ValueBetween("sentiment_compound", -1, 1),
        AcceptedValues("sentiment_label", LABELS),
    ],
    POSTS: [
        UniqueCombination(("post_id", "coin_id")),
        NotNull("post_id"),
        NotNull("coin_id"),
        ValueBetween("sentiment_compound", -1, 1),
    ],
    COINS: [Unique("coin_id"), NotNull("coin_id")],
    COIN_DAYS: [
        UniqueCombination(("coin_id", "market_date")),
        NotNull("coin_id"),
        NotNull("market_date"),
        Relationship("coin_id", COINS, "coin_id"),
        ValueBetween("news_sentiment_avg", -1, 1),
    ],
    FEED_DAYS: [UniqueCombination(("news_date", "feed"))],
}


def quality_report(
    read_table: Callable[[str], DataFrame], tables: Iterable[str] = CHECKS
) -> DataFrame:
    """Count the failures of every check declared for ``tables``. ``read_table`` loads a table by name."""
    return count_failures({name: CHECKS[name] for name in tables}, read_table)


def log_failed_checks(report: DataFrame) -> int:
    """Log a warning for each failed check in the report and return the number of failed checks."""
    failed_checks = report.filter("failures > 0").collect()
    for check in failed_checks:
        log.warning("%s: %s(%s) has %d failure(s)", *check)
    return len(failed_checks)


def with_failed_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Add ``failed_columns`` to a silver table, using its row-level checks plus a not-null check on its time column."""
    _, time_column = LAYOUTS[table_name]
    checks = [check for check in CHECKS[table_name] if isinstance(check, RowCheck)]
    return df.withColumn(
        "failed_columns", failed_columns([*checks, NotNull(time_column)])
    )


def quarantine(warehouse: Warehouse, sources: Iterable[str] = SOURCES) -> DataFrame:
    """Split each silver table into ``<table>_clean`` and ``<table>_quarantine``, and list the quarantined rows."""

    def split_table(source: str) -> DataFrame:
        name = SILVER_SPECS[source].table_name
        checked_df = with_failed_columns(name, warehouse.read(name))
        outputs = {
            "clean": checked_df.filter("failed_columns = ''").drop("failed_columns"),
            "quarantine": checked_df.filter("failed_columns != ''"),
        }
        stored = run_concurrently(
            warehouse.spark,
            lambda suffix: warehouse.store(f"{name}_{suffix}", outputs[suffix]),
            outputs,
        )
        _, time_column = LAYOUTS[name]
        return stored["quarantine"].selectExpr(
            f"'{name}' AS table_name",
            f"{RECORD_ID[source]} AS record_id",
            "coin_id",
            f"{time_column} AS record_at",
            "failed_columns",
        )

    return union_by_name(
        run_concurrently(warehouse.spark, split_table, sources).values()
    )
