"""Pipeline monitoring: unloaded files, invalid records, row count reconciliation and source freshness."""

from collections.abc import Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.json_records import find_field_errors, parse_conforming_json
from tickertone.functions.text import has_text
from tickertone.functions.times import HOUR, hours_between, parse_iso_timestamp, utc_day
from tickertone.operators.frames import union_by_name
from tickertone.operators.joins import with_group_aggregates
from tickertone.operators.timelines import find_gaps, collapse_to_intervals
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import materialize
from tickertone.schemas import LANDED

RUN_INTERVAL = timedelta(hours=6)

_SOURCE_FROM_PATH = "left(file_path, instr(file_path, '/') - 1)"

# The column by which freshness is tracked for each source.
_FRESHNESS_KEYS = {"markets": "coin_id", "news": "feed", "posts": "coin_id"}


def unseen_files(lines: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return the landing files in ``lines`` that are missing from their source's bronze table.

    A file is ``late`` if a later run has already been loaded.
    """
    landed_files = (
        lines.withColumn("is_record", has_text(F.col("line_text")))
        .groupBy("file_path")
        .agg(
            *aliased_exprs(
                file_modified_at="max(file_modified_at)", records="count_if(is_record)"
            )
        )
        .withColumn("source_name", F.expr(_SOURCE_FROM_PATH))
        .filter(F.col("source_name").isin(list(bronze)))
    )
    files = (
        df.selectExpr(f"'{source}' source_name", "_source_file file_path")
        for source, df in bronze.items()
    )
    loaded_files = materialize(union_by_name(files).distinct())
    latest_loaded = loaded_files.groupBy("source_name").agg(
        *aliased_exprs(latest_loaded="max(file_path)")
    )
    return (
        landed_files.join(loaded_files, ["source_name", "file_path"], "left_anti")
        .join(
            F.broadcast(latest_loaded), "source_name", "left"
        )  # Safe to broadcast: one row per source.
        .selectExpr(
            "source_name",
            "file_path",
            "file_modified_at",
            "records",
            "(latest_loaded > file_path) IS TRUE AS late",
        )
    )


def find_landing_faults(lines: DataFrame) -> DataFrame:
    """Find errors in landing lines that a bronze load would silently convert to nulls.

    Returns one row per line and error, including the line text. The error type is ``malformed``,
    ``missing_field``, ``unknown_field`` or ``wrong_type``.
    """
    source = F.expr(_SOURCE_FROM_PATH)
    text = F.col("line_text")

    def matches_schema(name: str) -> Column:
        keys_match = F.array_sort(F.json_object_keys(text)) == F.lit(
            sorted(LANDED[name])
        )
        return F.when(
            source == name,
            F.isnotnull(parse_conforming_json(text, LANDED[name])) & keys_match,
        )

    @F.arrow_udf("array<struct<field_name: string, fault: string>>")
    def find_line_errors(sources: pa.Array, texts: pa.Array) -> pa.Array:
        errors = [
            find_field_errors(line, LANDED[name])
            for name, line in zip(sources.to_pylist(), texts.to_pylist())
        ]
        return pa.array(
            errors,
            pa.list_(pa.struct([("field_name", pa.string()), ("fault", pa.string())])),
        )

    candidate_lines = lines.filter(
        has_text(text) & ~F.coalesce(*map(matches_schema, LANDED))
    )
    return candidate_lines.select(
        "file_path", "line_no", F.inline(find_line_errors(source, text)), "line_text"
    )


def layer_reconciliation(
    bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile bronze row counts with silver, rejected and duplicate row counts per source and ingest date."""
    file_counts = union_by_name(
        df.groupBy(
            utc_day(parse_iso_timestamp(F.col("_ingested_at"))).alias("ingest_date"),
            "_source_file",
        ).agg(
            *aliased_exprs(
                source_name=f"'{source}'",
                landed="count(*)",
                rejected=f"count_if(NOT ({SILVER_SPECS[source].required}))",
            )
        )
        for source, df in bronze.items()
    )
    silver_rows = union_by_name(
        df.select(
            utc_day(F.col("ingested_at")).alias("ingest_date"),
            *aliased_exprs(source_name=f"'{source}'", kept="1"),
        )
        for source, df in silver.items()
    )
    return (
        union_by_name([file_counts, silver_rows])
        .groupBy("source_name", "ingest_date")
        .agg(
            *aliased_exprs(
                source_files="count(_source_file)",
                bronze_rows="coalesce(sum(landed), 0)",
                rejected_rows="coalesce(sum(rejected), 0)",
                silver_rows="count(kept)",
            )
        )
        .withColumn(
            "duplicate_rows", F.expr("bronze_rows - rejected_rows - silver_rows")
        )
    )


def source_freshness(
    bronze: Mapping[str, DataFrame],
    as_of: datetime | None = None,
    stale_after: timedelta = 2 * RUN_INTERVAL,
) -> DataFrame:
    """Return the last ingest time of each coin and feed, and whether it is stale at ``as_of``.

    ``as_of`` defaults to the latest ingest time across all sources.
    """
    last_ingests = materialize(
        union_by_name(
            df.selectExpr(
                f"'{source}' AS source_name",
                f"{_FRESHNESS_KEYS[source]} AS subject",
                "_ingested_at",
            )
            for source, df in bronze.items()
        )
        .groupBy("source_name", "subject")
        .agg(
            F.max(parse_iso_timestamp(F.col("_ingested_at"))).alias("last_ingested_at")
        )
    )
    reference_time = (
        last_ingests.select(F.max("last_ingested_at")).scalar()
        if as_of is None
        else F.lit(as_of)
    )
    return (
        last_ingests.dropna()
        .withColumn(
            "age_hours",
            F.greatest(
                hours_between(F.col("last_ingested_at"), reference_time), F.lit(0.0)
            ),
        )
        .withColumn("stale", F.col("age_hours") > stale_after / HOUR)
    )


def snapshot_gaps(
    snapshots: DataFrame, gap_threshold: timedelta = 1.5 * RUN_INTERVAL
) -> DataFrame:
    """Find gaps in each coin's price history and count the full days each gap leaves without a closing price."""
    start, end = F.col("gap_start"), F.col("gap_end")
    return find_gaps(
        snapshots, "coin_id", "last_updated_at", gap_threshold
    ).withColumns(
        {
            "gap_hours": hours_between(start, end),
            "missing_days": F.greatest(
                F.datediff(utc_day(end), utc_day(start)) - 1, F.lit(0)
            ),
        }
    )


def coin_name_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each coin's name and ticker. The coin dimension keeps only the latest values."""
    valid_snapshots = snapshots.filter(
        "last_updated_at IS NOT NULL AND name != '' AND symbol != ''"
    )
    return collapse_to_intervals(
        valid_snapshots, "coin_id", "last_updated_at", ["symbol", "name"]
    ).selectExpr(
        "coin_id",
        "int(stretch_no) AS version_no",
        "symbol",
        "name",
        "valid_from",
        "valid_to",
        "row_count AS snapshots",
    )


def shared_tickers(coins: DataFrame) -> DataFrame:
    """Find coins in the dimension that share a ticker and therefore match each other's articles and posts.

    ``likely_coin_id`` is the coin with the largest market cap, which the ticker alone most likely refers to.
    """
    aggregates = aliased_exprs(
        coins_sharing="count(*)",
        likely_coin_id="min_by(coin_id, struct(-coalesce(latest_market_cap_usd, 0), coin_id))",
    )
    tickers = coins.filter("symbol != ''").selectExpr(
        "symbol", "coin_id", "name", "latest_market_cap_usd"
    )
    return with_group_aggregates(
        tickers, ["symbol"], aggregates, spread_by="coin_id"
    ).filter("coins_sharing > 1")
