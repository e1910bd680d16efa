"""Full builds: from the landing zone through bronze, silver and gold to the data quality report."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.frames import create_df_from_rows, union_by_name
from tickertone.operators.sentiment import Lexicon
from tickertone.plans import gold
from tickertone.plans.bronze import load_bronze, refresh_bronze
from tickertone.plans.extract import IS_FAILED, RunResults, StoredResponses, extract
from tickertone.plans.quality import log_failed_checks, quality_report
from tickertone.plans.silver import SILVER_SPECS, update_silver
from tickertone.runtime import run_concurrently
from tickertone.schemas import SOURCES
from tickertone.sources.landing import LandingZone
from tickertone.sources.warehouse import (
    ARTICLES,
    BRONZE_TABLES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    INPUTS,
    POSTS,
    QUALITY_REPORT,
    SNAPSHOTS,
    Warehouse,
)

log = logging.getLogger(__name__)

# The tables that depend on a single source, in build order. Only the daily coin fact combines sources.
_TABLES_BY_SOURCE = {
    "markets": (BRONZE_TABLES["markets"], SNAPSHOTS, COINS),
    "news": (BRONZE_TABLES["news"], ARTICLES, FEED_DAYS),
    "posts": (BRONZE_TABLES["posts"], POSTS),
}
_TABLE_BUILDERS = {
    **{spec.table_name: spec.build for spec in SILVER_SPECS.values()},
    COINS: gold.build_coin_dimension,
    FEED_DAYS: gold.build_market_sentiment_fact,
}
# The column of the daily fact that counts each source's rows.
_FACT_COUNT_COLUMNS = {
    "markets": "price_snapshots",
    "news": "news_articles",
    "posts": "reddit_posts",
}


def get_active_sources(with_posts: bool) -> tuple[str, ...]:
    """Return the sources to build. Markets and news are always included; forum posts are optional."""
    return tuple(source for source in SOURCES if with_posts or source != "posts")


def get_upstream_tables(table_name: str, with_posts: bool = True) -> list[str]:
    return [table for table in INPUTS[table_name] if with_posts or table != POSTS]


def rebuild_table(
    warehouse: Warehouse,
    table_name: str,
    with_posts: bool = True,
    now: datetime | None = None,
) -> None:
    """Fully rebuild one silver or gold table from its stored upstream tables."""
    upstream_dfs = [
        warehouse.table(table).read()
        for table in get_upstream_tables(table_name, with_posts)
    ]
    if table_name == COIN_DAYS:
        warehouse.switch_forum(with_posts)
        coins, *silver_dfs = upstream_dfs
        df = gold.build_coin_daily_fact(gold.coin_days(*silver_dfs), coins, now)
    else:
        df = _TABLE_BUILDERS[table_name](*upstream_dfs)
    with warehouse.catching_up(table_name):
        warehouse.table(table_name).replace(df)
    log.info("rebuilt %s", table_name)


def check_warehouse(warehouse: Warehouse, with_posts: bool = True) -> DataFrame:
    """Run data quality checks on the active sources' tables, then store and return the report."""
    tables = [
        table_name
        for source in get_active_sources(with_posts)
        for table_name in _TABLES_BY_SOURCE[source]
    ]
    return warehouse.store(
        QUALITY_REPORT, quality_report(warehouse.read, [*tables, COIN_DAYS])
    )


def rebuild_tables(
    zone: LandingZone | None,
    warehouse: Warehouse,
    with_posts: bool = True,
    full_refresh: bool = False,
    now: datetime | None = None,
    merge_silver: bool = False,
) -> None:
    """Load new deliveries into bronze, then rebuild every silver and gold table. Sources run concurrently.

    Without a ``zone``, bronze is used as is. With ``full_refresh``, it is fully reloaded from the zone. With
    ``merge_silver``, pending loads are merged into the existing silver tables, giving the same rows as a rebuild.
    """

    def build_source(source: str) -> None:
        if zone is not None:
            (refresh_bronze if full_refresh else load_bronze)(
                zone, warehouse, source, now
            )
        for table_name in _TABLES_BY_SOURCE[source][1:]:
            if merge_silver and table_name == SILVER_SPECS[source].table_name:
                update_silver(warehouse, source)
            else:
                rebuild_table(warehouse, table_name)

    run_concurrently(warehouse.spark, build_source, get_active_sources(with_posts))
    rebuild_table(warehouse, COIN_DAYS, with_posts, now)


def build(
    zone: LandingZone | None,
    warehouse: Warehouse,
    with_posts: bool = True,
    full_refresh: bool = False,
    now: datetime | None = None,
) -> DataFrame:
    """Run :func:`rebuild_tables` and the quality checks, and return the report. Failed checks are non-blocking.

    The build is idempotent: rerunning it, even after an interruption, never double-counts a row.
    """
    rebuild_tables(zone, warehouse, with_posts, full_refresh, now)
    return check_warehouse(warehouse, with_posts)


def build_with_merge(
    zone: LandingZone, warehouse: Warehouse, with_posts: bool = True
) -> DataFrame:
    """Produce the same tables and report as :func:`build` without casting and deduplicating silver history again."""
    rebuild_tables(zone, warehouse, with_posts, merge_silver=True)
    return check_warehouse(warehouse, with_posts)


@dataclass(frozen=True)
class QualityGateOutcome:
    """Quality gate result for one table: ``passed``, ``failed`` or ``skipped``. Skipped tables have no counts."""

    outcome: str
    table_rows: int | None = None
    failed_checks: int | None = None


@dataclass(frozen=True)
class GatedBuildResult:
    """Outcomes of :func:`build_with_quality_gates`, keyed by table name."""

    warehouse: Warehouse
    outcomes: dict[str, QualityGateOutcome]

    @property
    def passed(self) -> bool:
        return all(result.outcome == "passed" for result in self.outcomes.values())

    def report(self) -> DataFrame:
        schema = {
            "table_name": "string",
            "outcome": "string",
            "table_rows": "bigint",
            "failed_checks": "int",
        }
        rows = [
            (table_name, *astuple(self.outcomes[table_name]))
            for table_name in INPUTS
            if table_name in self.outcomes
        ]
        return create_df_from_rows(self.warehouse.spark, rows, schema)


def build_with_quality_gates(
    warehouse: Warehouse, with_posts: bool = True, now: datetime | None = None
) -> GatedBuildResult:
    """Rebuild silver and gold from bronze, skipping tables downstream of a failed quality check.

    A failed table is kept for inspection. Its downstream tables keep their previous version.
    """
    outcomes: dict[str, QualityGateOutcome] = {}

    def build_and_check(table_name: str) -> None:
        if any(
            outcomes[table].outcome != "passed"
            for table in get_upstream_tables(table_name, with_posts)
        ):
            outcomes[table_name] = QualityGateOutcome("skipped")
            return
        if INPUTS[table_name]:
            rebuild_table(warehouse, table_name, with_posts, now)
        failed_checks = log_failed_checks(quality_report(warehouse.read, [table_name]))
        outcomes[table_name] = QualityGateOutcome(
            "failed" if failed_checks else "passed",
            warehouse.read(table_name).count(),
            failed_checks,
        )

    def build_source(source: str) -> None:
        for table_name in _TABLES_BY_SOURCE[source]:
            build_and_check(table_name)

    run_concurrently(warehouse.spark, build_source, get_active_sources(with_posts))
    build_and_check(COIN_DAYS)
    return GatedBuildResult(warehouse, outcomes)


@dataclass(frozen=True)
class RefreshResult:
    """Result of one :func:`refresh` call: the newly reported runs and the data quality report."""

    warehouse: Warehouse
    runs: RunResults
    checks: DataFrame

    @property
    def exit_status(self) -> int:
        """1 if a newly reported run failed or a source's job raised an exception, otherwise 0."""
        return int(not self.runs.succeeded)

    def summary(self) -> DataFrame:
        """Return this call's run, failed run and record counts per source, plus the source's daily fact total."""
        map_entries = ", ".join(
            f"'{source}', sum({column})"
            for source, column in _FACT_COUNT_COLUMNS.items()
        )
        totals = self.warehouse.read(COIN_DAYS).selectExpr(
            f"explode(map({map_entries})) AS (source_name, fact_total)"
        )
        return (
            union_by_name([self.runs.outcomes, totals])
            .groupBy("source_name")
            .agg(
                F.count("run_id").alias("runs"),
                F.count_if(F.expr(IS_FAILED)).alias("failed_runs"),
                F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
                F.lit(self.exit_status).alias("exit_status"),
                F.coalesce(F.sum("fact_total"), F.lit(0)).alias("fact_total"),
            )
        )


def refresh(
    responses: StoredResponses,
    lexicon: Lexicon | None,
    zone: LandingZone,
    warehouse: Warehouse,
    sources: Iterable[str] = SOURCES,
    with_posts: bool = True,
    build_step: Callable[[LandingZone, Warehouse, bool], DataFrame] = build_with_merge,
) -> RefreshResult:
    """Extract the selected ``sources``, then build from all landed data. This is the entry point for schedulers.

    The build runs even if sources fail, and unselected sources keep their measures. Runs are marked as
    reported only after the build, so an interruption cannot hide a failure.
    """
    extraction = extract(responses, lexicon, zone, sources, warehouse)
    quality_report = build_step(zone, warehouse, with_posts)
    return RefreshResult(
        warehouse, extraction.report_new_runs(zone.run_log), quality_report
    )
