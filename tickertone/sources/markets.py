"""Parse market responses: one JSON array of coins per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.json_records import with_parsed_json
from tickertone.operators.ranking import top_k
from tickertone.operators.tagging import NEWS_TICKERS, IS_SEARCHABLE, search_terms
from tickertone.schemas import MARKET_RECORD
from tickertone.sources.responses import (
    SUCCESS_CONDITION,
    build_failure_reason_sql,
    deduplicate_responses,
)

DEFAULT_COIN_LIMIT = 30
MAX_COIN_LIMIT = 250

_QUOTE_FIELDS = {
    name: data_type for name, data_type in MARKET_RECORD.items() if name != "coin_id"
}


def parse_market_responses(payloads: DataFrame) -> DataFrame:
    """Return one row per run with its ``status``, parsed ``coins`` and failure ``reason``, if any."""
    body = F.when(F.expr(SUCCESS_CONDITION), F.col("body"))
    parsed_df = with_parsed_json(
        deduplicate_responses(payloads, ["run_id"]),
        "coins",
        body,
        [{"id": "string"} | _QUOTE_FIELDS],
    )
    return parsed_df.selectExpr(
        "run_id", "status", "coins", f"{build_failure_reason_sql('coins')} AS reason"
    )


def market_records(responses: DataFrame) -> DataFrame:
    """Explode :func:`parse_market_responses` output into one twelve-field record per coin, plus its ``_run_id``."""
    coins_df = responses.selectExpr(
        "run_id AS _run_id", "explode_outer(coins) AS coin"
    ).filter("coin IS NOT NULL")
    return coins_df.select("coin.*", "_run_id").withColumnRenamed("id", "coin_id")


def coin_universe(records: DataFrame) -> DataFrame:
    """Return the distinct searchable coins for each run, with their forum search queries."""
    coins_df = (
        records.filter(IS_SEARCHABLE)
        .selectExpr("_run_id AS run_id", "coin_id", "name", "symbol")
        .distinct()
    )
    return coins_df.withColumn(
        "search_query", F.expr("""concat('"', name, '" OR ', upper(symbol))""")
    )


def build_search_terms(responses: DataFrame) -> DataFrame:
    """Return one row per run with its news search ``terms``, all derived from a single response."""
    coins = F.expr("""
        transform(
            filter(coins, coin -> coin.id != '' AND coin.name != '' AND coin.symbol != ''),
            coin -> struct(coin.id AS coin_id, coin.name AS name, coin.symbol AS symbol))
    """)
    terms = F.flatten(F.transform(coins, lambda coin: search_terms(coin, NEWS_TICKERS)))
    return responses.select("run_id", terms.alias("terms"))


def top_coins(records: DataFrame, limit: int = DEFAULT_COIN_LIMIT) -> DataFrame:
    """Return the top ``limit`` coins (at most 250) per run by market cap. Duplicate coins use their highest cap."""
    market_caps_df = (
        records.selectExpr("_run_id AS run_id", "coin_id", "market_cap")
        .filter("run_id IS NOT NULL AND coin_id IS NOT NULL AND market_cap IS NOT NULL")
        .groupBy("run_id", "coin_id")
        .agg(*aliased_exprs(market_cap="max(market_cap)"))
    )
    return top_k(
        market_caps_df,
        ["run_id"],
        [F.desc("market_cap"), F.asc("coin_id")],
        min(limit, MAX_COIN_LIMIT),
        "cap_rank",
    )
