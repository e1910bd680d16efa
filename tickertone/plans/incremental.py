"""Incremental updates: recompute only the date partitions affected by new rows.

The warehouse tracks each table's pending changes, so an update is correct after any number of loads, and
after an interruption between any two writes.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import timestamp_or_now
from tickertone.operators.changes import apply_changes, compute_changes
from tickertone.operators.frames import create_empty_df, union_by_name
from tickertone.operators.joins import broadcast_if_small
from tickertone.plans import gold
from tickertone.plans.bronze import load_bronze
from tickertone.plans.build import (
    get_active_sources,
    check_warehouse,
    get_upstream_tables,
)
from tickertone.plans.silver import SILVER_SPECS, update_silver
from tickertone.runtime import materialize, run_concurrently
from tickertone.schemas import COIN_DAY, COIN_DAY_KEY
from tickertone.sources.landing import LandingZone
from tickertone.sources.table import ALL_PARTITIONS, NULL_PARTITION, DayTable
from tickertone.sources.warehouse import (
    ARTICLES,
    COIN_DAY_CHANGES,
    COIN_DAYS,
    COINS,
    FEED_DAYS,
    SNAPSHOTS,
    Warehouse,
)

# Floating-point averages vary slightly with summation order; don't treat that as a change.
_AVERAGE_TOLERANCES = {"news_sentiment_avg": 1e-9, "reddit_sentiment_avg": 1e-9}


def merge_with_changes(warehouse: Warehouse, source: str) -> DataFrame:
    """Run :func:`update_silver` and return all rows of the silver table with their ``change_type``."""
    silver = warehouse.table(SILVER_SPECS[source].table_name)
    old_df = materialize(silver.read())
    changed_days = update_silver(warehouse, source)
    unchanged_df = silver.read_days(silver.days - changed_days).withColumn(
        "change_type", F.lit("unchanged")
    )
    return compute_changes(
        old_df.filter(silver.day.isin(*changed_days)),
        silver.read_days(changed_days),
        SILVER_SPECS[source].keys,
    ).union(unchanged_df)


def update_rollup(
    warehouse: Warehouse,
    table_name: str,
    silver_name: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the partitions of a daily rollup whose upstream silver data has changed."""
    with warehouse.catching_up(table_name) as stale_days:
        table = warehouse.table(table_name)
        silver = warehouse.table(silver_name)
        if ALL_PARTITIONS in stale_days:
            table.replace(aggregate(silver.read()))
        else:
            table.replace_days(aggregate(silver.read_days(stale_days)), stale_days)


def update_coins(warehouse: Warehouse) -> None:
    """Upsert the snapshots from changed partitions into the coin dimension."""
    with warehouse.catching_up(COINS) as stale_days:
        coins = warehouse.table(COINS)
        snapshots = warehouse.table(SNAPSHOTS)
        if ALL_PARTITIONS in stale_days:
            coins.replace(gold.build_coin_dimension(snapshots.read()))
        elif stale_days:
            coins.replace(
                gold.merge_coin_dimension(coins.read(), snapshots.read_days(stale_days))
            )


def restate_coin_days(
    warehouse: Warehouse, with_posts: bool = True, now: datetime | None = None
) -> DataFrame:
    """Incrementally update the daily coin fact, and publish and return only the changed rows.

    Measures are recomputed only for the days on which silver changed. Rows for other days can still change if
    the coin was renamed or the previous row's close price was corrected.
    """
    warehouse.switch_forum(with_posts)
    with warehouse.catching_up(COIN_DAYS) as stale_days:
        fact = warehouse.table(COIN_DAYS)
        dimension, *silver_tables = map(
            warehouse.table, get_upstream_tables(COIN_DAYS, with_posts)
        )
        if ALL_PARTITIONS in stale_days:
            stale_days = fact.days.union(*(table.days for table in silver_tables))

        coins = dimension.read()
        affected_df = _get_affected_coin_days(fact, stale_days, coins)
        daily_df = union_by_name(
            [
                gold.coin_days(
                    *(table.read_days(stale_days) for table in silver_tables)
                ),
                affected_df,
            ]
        )
        old_df, new_df = union_by_name(
            [fact.read_days(stale_days), affected_df]
        ), gold.with_coin_names(gold.with_price_change(daily_df), coins)
        old_df, new_df = (
            df.filter("context_only IS NOT TRUE").selectExpr(*COIN_DAY)
            for df in (old_df, new_df)
        )
        diff_df = compute_changes(
            old_df, new_df, list(COIN_DAY_KEY), _AVERAGE_TOLERANCES
        )
        changes = warehouse.store(
            COIN_DAY_CHANGES, diff_df.filter("change_type != 'unchanged'")
        )
        apply_coin_day_changes(fact, changes, now)
        return changes


def apply_coin_day_changes(
    fact: DayTable, changes: DataFrame, now: datetime | None = None
) -> None:
    """Idempotently apply published changes to a copy of the daily fact, rewriting only the affected partitions."""
    changed_days = fact.days_of(changes)
    timestamped_changes = changes.withColumn("_built_at", timestamp_or_now(now))
    fact.replace_days(
        apply_changes(
            fact.read_days(changed_days), timestamped_changes, list(COIN_DAY_KEY)
        ),
        changed_days,
    )


def update_tables(
    zone: LandingZone,
    warehouse: Warehouse,
    with_posts: bool = True,
    now: datetime | None = None,
) -> DataFrame:
    """Load new deliveries and incrementally update silver and gold. Return the daily fact's changed rows."""

    def update_source(source: str) -> None:
        load_bronze(zone, warehouse, source, now)
        update_silver(warehouse, source)
        if source == "markets":
            update_coins(warehouse)
        if source == "news":
            update_rollup(
                warehouse, FEED_DAYS, ARTICLES, gold.build_market_sentiment_fact
            )

    run_concurrently(warehouse.spark, update_source, get_active_sources(with_posts))
    return restate_coin_days(warehouse, with_posts, now)


def update(
    zone: LandingZone,
    warehouse: Warehouse,
    with_posts: bool = True,
    now: datetime | None = None,
) -> DataFrame:
    """Run an incremental build, producing the same tables as a full build. Return the data quality report."""
    update_tables(zone, warehouse, with_posts, now)
    return check_warehouse(warehouse, with_posts)


def _get_affected_coin_days(
    fact: DayTable, stale_days: set[str], coins: DataFrame
) -> DataFrame:
    """Return the existing rows outside ``stale_days`` that a restatement needs. Only these rows are shuffled.

    This includes all rows of renamed coins, and every other coin's first and last row in each contiguous range of
    non-stale days. The last row is ``context_only``: it can't change, but supplies the next row's previous close.
    """
    unchanged_days = fact.days - stale_days
    if not unchanged_days:
        return create_empty_df(fact.spark, COIN_DAY | {"context_only": "boolean"})
    current_names = broadcast_if_small(
        coins.selectExpr("coin_id", "symbol AS new_symbol", "name AS new_name")
    )
    existing_df = fact.read_days(unchanged_days).join(current_names, "coin_id", "left")
    name_unchanged = "symbol <=> new_symbol AND name <=> new_name"
    row_struct = f"struct({', '.join(COIN_DAY)})"
    stale_dates = F.lit(sorted(stale_days - {NULL_PARTITION})).cast("array<date>")
    prior_stale_count = F.size(
        F.filter(stale_dates, lambda stale_date: stale_date < F.col("market_date"))
    )
    boundary_df = (
        existing_df.filter(f"{name_unchanged} AND market_date IS NOT NULL")
        .groupBy("coin_id", prior_stale_count)
        .agg(
            *aliased_exprs(
                ends=f"array_distinct(array(min_by({row_struct}, market_date), max_by({row_struct}, market_date)))"
            )
        )
        .selectExpr("posexplode(ends) AS (place, day)")
        .selectExpr("day.*", "place > 0 AS context_only")
    )
    return materialize(
        union_by_name(
            [
                boundary_df,
                existing_df.filter(f"NOT ({name_unchanged})").selectExpr(*COIN_DAY),
            ]
        )
    )
