"""Silver layer: bronze rows cast to the silver schema and deduplicated by key.

Runs overlap, so the same quote, article or post is ingested many times. Deduplication depends only on row
values, never on row order, so a full rebuild and incremental merges produce the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.times import parse_iso_timestamp
from tickertone.operators.joins import fits_broadcast, join_null_safe
from tickertone.operators.ranking import keep_first
from tickertone.runtime import materialize
from tickertone.schemas import ARTICLE, POST, SNAPSHOT
from tickertone.sources.table import ALL_PARTITIONS, DayTable
from tickertone.sources.warehouse import ARTICLES, POSTS, SNAPSHOTS, Warehouse

_SNAPSHOT_COLUMN_MAPPING = {
    "current_price": "price_usd",
    "market_cap": "market_cap_usd",
    "total_volume": "volume_24h_usd",
    "high_24h": "high_24h_usd",
    "low_24h": "low_24h_usd",
    "price_change_percentage_24h": "price_change_pct_24h",
    "_run_id": "run_id",
}


def _with_timestamps(bronze: DataFrame, **source_columns: str) -> DataFrame:
    source_columns["ingested_at"] = "_ingested_at"
    return bronze.withColumns(
        {
            target: parse_iso_timestamp(F.col(source))
            for target, source in source_columns.items()
        }
    )


def _convert_snapshots(bronze: DataFrame) -> DataFrame:
    return (
        _with_timestamps(bronze, last_updated_at="last_updated")
        .withColumns(
            {
                "symbol": F.lower("symbol"),
                "market_cap_rank": F.expr("try_cast(market_cap_rank AS int)"),
            }
        )
        .withColumnsRenamed(_SNAPSHOT_COLUMN_MAPPING)
        .selectExpr(*SNAPSHOT)
    )


def _convert_articles(bronze: DataFrame) -> DataFrame:
    parsed = _with_timestamps(bronze, published_at="published_at")
    return parsed.withColumn(
        "event_at", F.coalesce("published_at", "ingested_at")
    ).selectExpr(*ARTICLE)


def _convert_posts(bronze: DataFrame) -> DataFrame:
    int_casts = {
        name: F.expr(f"try_cast({name} AS int)") for name in ("score", "num_comments")
    }
    return (
        _with_timestamps(bronze, created_at="created_utc")
        .withColumns(int_casts)
        .selectExpr(*POST)
    )


@dataclass(frozen=True)
class SilverTableSpec:
    """Filtering, conversion and deduplication rules for one source's silver table."""

    table_name: str
    required: str
    convert: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    latest_wins: bool

    def sightings(self, bronze: DataFrame) -> DataFrame:
        """Return the bronze rows that have all required values, converted to the silver schema."""
        return self.convert(bronze.filter(self.required))

    def deduplicate(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Keep the latest ingested row per key if ``latest_wins``, otherwise the earliest.

        A null ingest time counts as the earliest. Ties are broken by the remaining columns from left to right,
        ascending with nulls last.
        """
        keys = [*self.keys, *extra_keys]
        ingest_order = (
            F.desc_nulls_last("ingested_at")
            if self.latest_wins
            else F.asc_nulls_first("ingested_at")
        )
        tiebreakers = [
            F.asc_nulls_last(name)
            for name in df.columns
            if name not in (*keys, "ingested_at")
        ]
        return keep_first(df, keys, [ingest_order, *tiebreakers])

    def build(self, bronze: DataFrame) -> DataFrame:
        """Build the full silver table from bronze rows."""
        return self.deduplicate(self.sightings(bronze))

    def merge(self, table: DayTable, new_bronze: DataFrame) -> set[str]:
        """Upsert new bronze rows into the stored table. The merge is idempotent.

        Rewrites only the day partitions that gain a row or may lose one, and returns those days.
        """
        incoming = self.sightings(new_bronze)
        if not table.exists:
            table.replace(self.deduplicate(incoming))
            return table.days
        if table.time_column in self.keys:
            # The key determines the partition, so an existing match can only be in the incoming row's partition.
            days = table.days_of(incoming)
        else:
            incoming, days = self._contenders(
                table, materialize(self.deduplicate(incoming))
            )
        table.replace_days(self._merged(table.read_days(days), incoming), days)
        return days

    def _merged(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Union the existing and incoming rows and deduplicate them by key.

        Existing keys are unique, so an existing row only needs ranking if its key may match an incoming one.
        """
        key_hash = F.hash(*self.keys)
        shared_hashes = materialize(
            existing.select(key_hash.alias("_hash")).intersect(
                incoming.select(key_hash)
            )
        )
        if not fits_broadcast(shared_hashes):
            return self.deduplicate(existing.unionByName(incoming))
        matched, unmatched = (
            existing.join(
                shared_hashes.hint("broadcast"), key_hash == F.col("_hash"), how
            )
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self.deduplicate(matched.unionByName(incoming)))

    def _contenders(
        self, table: DayTable, incoming: DataFrame
    ) -> tuple[DataFrame, set[str]]:
        """Return the incoming rows that are new or may replace an existing row, and the affected day partitions.

        A correction can move a row to any day, so all partitions are scanned, reading only key and time columns.
        """
        keys = incoming.select(*self.keys)
        incoming_keys = keys.hint("broadcast" if fits_broadcast(keys) else "merge")
        existing_matches = join_null_safe(
            table.read(), incoming_keys, self.keys, "left_semi"
        ).select(
            *self.keys,
            F.expr("ingested_at AS _rival_ingested_at"),
            table.day.alias("_rival_day"),
        )
        # Wrap the timestamps in arrays so that null compares as the earliest value.
        update_condition = f"array(ingested_at) {'>=' if self.latest_wins else '<='} array(_rival_ingested_at)"
        joined = join_null_safe(incoming, existing_matches, self.keys, "left")
        candidates = materialize(
            joined.filter(f"_rival_day IS NULL OR {update_condition}")
        )
        days = (
            candidates.select(F.explode(F.array(table.day, "_rival_day")))
            .dropna()
            .distinct()
        )
        return candidates.selectExpr(*table.fields), {day for (day,) in days.collect()}


SILVER_SPECS = {
    # A corrected quote replaces the earlier one.
    "markets": SilverTableSpec(
        SNAPSHOTS,
        required="coin_id IS NOT NULL AND current_price IS NOT NULL",
        convert=_convert_snapshots,
        keys=("coin_id", "last_updated_at"),
        latest_wins=True,
    ),
    # An article stays in its feed for many runs; its first ingest time is the fallback for a missing publish time.
    "news": SilverTableSpec(
        ARTICLES,
        required="article_id IS NOT NULL",
        convert=_convert_articles,
        keys=("article_id", "coin_id"),
        latest_wins=False,
    ),
    # Vote and comment counts change over time, so keep the latest version.
    "posts": SilverTableSpec(
        POSTS,
        required="post_id IS NOT NULL AND coin_id IS NOT NULL",
        convert=_convert_posts,
        keys=("post_id", "coin_id"),
        latest_wins=True,
    ),
}


def update_silver(warehouse: Warehouse, source: str) -> set[str]:
    """Merge new bronze loads into the source's silver table and return the rewritten day partitions.

    Rebuilds the table in full if the bronze table was replaced.
    """
    spec = SILVER_SPECS[source]
    bronze = warehouse.bronze(source)
    with warehouse.catching_up(spec.table_name) as pending_loads:
        silver = warehouse.table(spec.table_name)
        if ALL_PARTITIONS not in pending_loads:
            return (
                spec.merge(silver, bronze.read_loads(pending_loads))
                if pending_loads
                else set()
            )
        previous_days = silver.days
        silver.replace(spec.build(bronze.read()))
        return previous_days | silver.days
