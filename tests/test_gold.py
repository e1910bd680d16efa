"""Edge-case tests for the daily gold tables, using inputs small enough to verify by hand."""

import pytest

from tests.support import make_bronze_df, collect_dicts, collect_tuples
from tickertone.plans import gold, studies
from tickertone.plans.silver import SILVER_SPECS


def iso_timestamp(day, hour=12):
    return f"2026-01-{day:02}T{hour:02}:00:00Z"


def snapshots(spark, *quotes):
    return SILVER_SPECS["markets"].build(
        make_bronze_df(
            spark, "markets", [{"coin_id": "arvo"} | quote for quote in quotes]
        )
    )


def fact(spark, closes, scores):
    prices = snapshots(
        spark,
        *(
            {"last_updated": iso_timestamp(day), "current_price": close}
            for day, close in closes.items()
        ),
    )
    news = [
        {
            "article_id": str(day),
            "coin_id": "arvo",
            "published_at": iso_timestamp(day),
            "sentiment_compound": score,
        }
        for day, score in scores.items()
    ]
    return gold.with_price_change(
        gold.coin_days(
            prices, SILVER_SPECS["news"].build(make_bronze_df(spark, "news", news))
        )
    )


def test_price_change_uses_previous_row_not_previous_calendar_day(spark):
    rows = collect_dicts(fact(spark, {1: 100.0, 3: 110.0, 5: 0.0, 6: 50.0}, {4: 0.5}))
    changes = {row["market_date"].day: row["price_change_pct_1d"] for row in rows}
    assert changes == {1: None, 3: pytest.approx(0.1), 4: None, 5: None, 6: None}


def test_next_move_uses_next_day_with_news(spark):
    report = studies.sentiment_vs_next_move(
        fact(spark, {1: 100.0, 2: 110.0, 3: 132.0}, {1: -0.0625 + 1e-12, 3: None})
    )
    assert collect_tuples(report, "news_sentiment", "next_day_change_pct") == [
        (None, None),
        (-0.063, 20.0),
    ]


def test_daily_close_uses_latest_snapshot_including_nulls(spark):
    morning = {
        "last_updated": iso_timestamp(1, 10),
        "current_price": 1.0,
        "total_volume": 5.0,
    }
    noon = {
        "last_updated": iso_timestamp(1),
        "current_price": 2.0,
        "_ingested_at": iso_timestamp(1),
    }
    null_price_duplicate = noon | {
        "current_price": None,
        "total_volume": 9.0,
        "_ingested_at": iso_timestamp(2),
    }
    daily_df = gold.daily_prices(snapshots(spark, morning, noon, null_price_duplicate))
    assert collect_tuples(
        daily_df, "close_price_usd", "volume_24h_usd", "price_snapshots"
    ) == [(2.0, None, 2)]


def test_undated_article_is_counted_on_first_seen_date_of_each_tag(spark):
    observations = [(None, 1), (None, 2), ("arvo", 2), ("elan", 2), ("elan", 3)]
    rows = [
        {"article_id": "a", "coin_id": coin_id, "_ingested_at": iso_timestamp(day)}
        for coin_id, day in observations
    ]
    daily_rows = collect_dicts(
        gold.build_market_sentiment_fact(
            SILVER_SPECS["news"].build(make_bronze_df(spark, "news", rows))
        )
    )
    assert {row["news_date"].day: row["articles"] for row in daily_rows} == {1: 1, 2: 1}
