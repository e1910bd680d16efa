"""Reports and analyses relating daily sentiment metrics to price movements.

Windows run over one coin's daily rows, so partition size is bounded by the date range regardless of mention volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.columns import aliased_exprs
from tickertone.functions.times import DAY, utc_day
from tickertone.operators.frames import union_by_name
from tickertone.operators.timelines import as_of_join
from tickertone.plans.quality import MAX_PLAUSIBLE_PRICE
from tickertone.plans.silver import SILVER_SPECS
from tickertone.runtime import materialize

_EPSILON = 1e-9
"""Tolerance below which differences are treated as floating-point error."""

_COIN_DATE_WINDOW = "PARTITION BY coin_id ORDER BY market_date"


def _day_range_window(start: int, end: int) -> str:
    """Build a per-coin window clause from ``start`` to ``end`` calendar days away. Missing days do not extend it."""
    return f"OVER ({_COIN_DATE_WINDOW} RANGE BETWEEN {start} FOLLOWING AND {end} FOLLOWING)"


def _is_plausible_price_sql(price: str) -> str:
    return f"{price} > 0 AND {price} <= {MAX_PLAUSIBLE_PRICE}"


def _round_sql(value: str, scale: int) -> str:
    """Build SQL that rounds half away from zero, even if floating-point error leaves the value just short of half."""
    return f"round({value} + sign({value}) * {_EPSILON}, {scale})"


def sentiment_vs_next_move(fact: DataFrame) -> DataFrame:
    """Return each coin's daily news sentiment with the percentage price change on its next day with news."""
    return (
        fact.filter("news_articles > 0")
        .withColumn(
            "next_change",
            F.expr(f"100 * lead(price_change_pct_1d) OVER ({_COIN_DATE_WINDOW})"),
        )
        .selectExpr(
            "coin_id",
            "market_date",
            "close_price_usd",
            "news_articles",
            f"{_round_sql('news_sentiment_avg', 3)} AS news_sentiment",
            f"{_round_sql('next_change', 2)} AS next_day_change_pct",
        )
        .orderBy(F.desc("market_date"), F.desc("news_articles"))
    )


def with_returns(daily_prices: DataFrame) -> DataFrame:
    """Add ``valid_close``, ``return_1d`` and ``next_return`` to daily closing prices, dropping rows with a null date.

    Unlike the fact table's price change, these exclude implausible prices and never span a missing day.
    """
    return (
        daily_prices.filter("market_date IS NOT NULL")
        .withColumn(
            "valid_close",
            F.expr(
                f"if({_is_plausible_price_sql('close_price_usd')}, close_price_usd, NULL)"
            ),
        )
        .selectExpr(
            "*",
            f"valid_close / max(valid_close) {_day_range_window(-1, -1)} - 1 AS return_1d",
            f"max(valid_close) {_day_range_window(1, 1)} / valid_close - 1 AS next_return",
        )
    )


def coin_day_returns(fact: DataFrame) -> DataFrame:
    """Compute calendar-day returns alongside daily sentiment, as input to the analyses below and the models."""
    return with_returns(fact).selectExpr(
        "coin_id",
        "market_date",
        "valid_close",
        "return_1d",
        "next_return",
        "news_articles",
        "news_sentiment_avg",
        "reddit_posts",
        "reddit_sentiment_avg",
    )


def compute_rolling_metrics(returns: DataFrame) -> DataFrame:
    """Compute each coin's average close, volatility and news sentiment over the trailing seven calendar days."""
    window_7d = _day_range_window(-6, 0)
    scored_articles = f"sum(nvl2(news_sentiment_avg, news_articles, NULL)) {window_7d}"
    return returns.selectExpr(
        "coin_id",
        "market_date",
        f"count(valid_close) {window_7d} AS priced_days",
        f"avg(valid_close) {window_7d} AS close_avg_7d",
        f"stddev_samp(return_1d) {window_7d} AS volatility_7d",
        f"sum(news_articles) {window_7d} AS news_articles_7d",
        f"try_divide(sum(news_sentiment_avg * news_articles) {window_7d}, {scored_articles}) AS news_sentiment_7d",
    )


def attention_spikes(
    returns: DataFrame, min_mentions: int = 5, factor: float = 3
) -> DataFrame:
    """Find days when a coin's mentions reach ``factor`` times its daily average over the previous week.

    A coin needs at least seven days of history to qualify.
    """
    return (
        returns.withColumn("mentions", F.expr("news_articles + reddit_posts"))
        .selectExpr(
            "*",
            f"coalesce(sum(mentions) {_day_range_window(-7, -1)}, 0) AS prior_mentions",
            f"datediff(market_date, min(market_date) OVER ({_COIN_DATE_WINDOW})) AS days_known",
        )
        .filter(
            f"days_known >= 7 AND mentions >= {min_mentions} AND 7 * mentions >= {factor} * prior_mentions"
        )
        .selectExpr(
            "coin_id",
            "market_date",
            "mentions",
            "prior_mentions",
            "return_1d",
            "next_return",
        )
    )


def sentiment_lead_lag(
    returns: DataFrame, max_lag_days: int = 3, min_pairs: int = 3
) -> DataFrame:
    """Correlate sentiment with the return ``lag_days`` later (earlier if negative), per coin and channel."""
    has_variance = " AND ".join(
        f"max({column}) - min({column}) > {_EPSILON}"
        for column in ("sentiment", "move")
    )
    pearson = "covar_pop(sentiment, move) / (stddev_pop(sentiment) * stddev_pop(move))"
    window_returns = f"collect_list(struct(market_date AS move_date, return_1d AS move)) {_day_range_window(-max_lag_days, max_lag_days)}"
    return (
        returns.withColumn("nearby", F.expr(window_returns))
        .selectExpr(
            "*",
            "stack(2, 'news', news_sentiment_avg, 'posts', reddit_sentiment_avg) AS (channel, sentiment)",
        )
        .selectExpr("*", "inline(nearby)")
        .filter("sentiment IS NOT NULL AND move IS NOT NULL")
        .groupBy(
            "coin_id",
            "channel",
            *aliased_exprs(lag_days="datediff(move_date, market_date)"),
        )
        .agg(
            *aliased_exprs(
                pairs="count(*)",
                correlation=f"if(count(*) >= {min_pairs} AND {has_variance}, greatest(-1D, least(1D, {pearson})), NULL)",
            )
        )
    )


def feed_hit_rate(articles: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute how often each feed's positive and negative articles match the direction of the next-day return."""
    signal_counts = (
        articles.filter(
            "coin_id IS NOT NULL AND sentiment_label IN ('positive', 'negative')"
        )
        .groupBy(
            "coin_id",
            utc_day(F.col("event_at")).alias("market_date"),
            "feed",
            "sentiment_label",
        )
        .agg(*aliased_exprs(calls="count(*)"))
    )
    returns = (
        with_returns(prices)
        .filter("next_return IS NOT NULL")
        .selectExpr("coin_id", "market_date", "next_return")
    )
    hits_sql = "sum(if(if(sentiment_label = 'positive', next_return > 0, next_return < 0), calls, 0))"
    return (
        signal_counts.join(returns, ["coin_id", "market_date"])
        .groupBy("feed", "sentiment_label")
        .agg(
            *aliased_exprs(
                calls="sum(calls)",
                hits=hits_sql,
                hit_rate=f"{hits_sql} / sum(calls)",
                mean_next_return="sum(calls * next_return) / sum(calls)",
            )
        )
    )


def news_price_impact(
    articles: DataFrame, snapshots: DataFrame, horizon: timedelta = DAY
) -> DataFrame:
    """As-of join each tagged article to its coin's last price in the ``horizon`` before it and in the one after it."""
    events = articles.filter("coin_id IS NOT NULL AND event_at IS NOT NULL")
    prices = snapshots.filter(_is_plausible_price_sql("price_usd")).selectExpr(
        "coin_id", "last_updated_at", "price_usd"
    )
    offsets = {"before": timedelta(0), "after": horizon}
    return as_of_join(
        events,
        prices,
        "coin_id",
        "event_at",
        "last_updated_at",
        offsets,
        tolerance=horizon,
    ).selectExpr(
        "article_id",
        "coin_id",
        "event_at",
        "sentiment_compound",
        "before.last_updated_at AS before_at",
        "before.price_usd AS price_before",
        "after.last_updated_at AS after_at",
        "after.price_usd AS price_after",
        "after.price_usd / before.price_usd - 1 AS price_change",
    )


def build_market_overview(prices: DataFrame, feed_days: DataFrame) -> DataFrame:
    """Build a daily summary of total market cap, market breadth, the largest coin and net news sentiment."""
    returns = with_returns(prices).withColumn(
        "cap",
        F.expr(
            "if(valid_close IS NOT NULL AND market_cap_usd > 0, market_cap_usd, NULL)"
        ),
    )
    news = feed_days.filter("news_date IS NOT NULL").withColumnRenamed(
        "news_date", "market_date"
    )
    return (
        union_by_name([returns, news])
        .groupBy("market_date")
        .agg(
            *aliased_exprs(
                priced_coins="count(valid_close)",
                advancers="count_if(return_1d > 0)",
                decliners="count_if(return_1d < 0)",
                total_market_cap_usd="sum(cap)",
                top_coin_id="min_by(coin_id, struct(-cap, coin_id)) FILTER (WHERE cap IS NOT NULL)",
                top_coin_share="max(cap) / sum(cap)",
                articles="coalesce(sum(articles), 0)",
                net_sentiment="try_divide(sum(positive_articles - negative_articles), sum(articles))",
            )
        )
    )


def sentiment_as_known(bronze_news: DataFrame, bronze_posts: DataFrame) -> DataFrame:
    """Compute final counts per coin and day, alongside point-in-time metrics as of the end of that day.

    Rebuilds add late-arriving articles and votes to past days. Using those in a backtest would cause look-ahead bias.
    """
    # Point-in-time metrics use an article's earliest version with an ingest time.
    # A version with a null ingest time still takes precedence in the final table.
    articles = SILVER_SPECS["news"].sightings(bronze_news.filter("coin_id IS NOT NULL"))
    articles = SILVER_SPECS["news"].deduplicate(
        articles.withColumn("timed", F.isnotnull("ingested_at")), "timed"
    )
    articles = articles.withColumns(
        {"market_date": utc_day(F.col("event_at")), "seen_on": _ingest_day()}
    ).selectExpr(
        "coin_id",
        "market_date",
        "row_number() OVER (PARTITION BY article_id, coin_id ORDER BY timed) = 1 AS final_article",
        "seen_on <= market_date AS known_article",
        "sentiment_compound",
    )

    # A post's latest version on each ingest date is valid until its next ingest date.
    posts = (
        SILVER_SPECS["posts"]
        .sightings(bronze_posts)
        .withColumn("seen_on", _ingest_day())
    )
    posts = (
        SILVER_SPECS["posts"]
        .deduplicate(posts, "seen_on")
        .withColumn("market_date", utc_day(F.col("created_at")))
        .withColumn(
            "seen_next",
            F.expr(
                "lead(seen_on) OVER (PARTITION BY post_id, coin_id ORDER BY seen_on)"
            ),
        )
        .selectExpr(
            "coin_id",
            "market_date",
            "seen_next IS NULL AS final_post",
            "seen_on <= market_date AND (seen_next IS NULL OR market_date < seen_next) AS known_post",
            "sentiment_compound",
            "score",
        )
    )
    return (
        union_by_name([articles, posts])
        .filter("market_date IS NOT NULL")
        .groupBy("coin_id", "market_date")
        .agg(
            *aliased_exprs(
                news_articles="count_if(final_article)",
                reddit_posts="count_if(final_post)",
                known_articles="count_if(known_article)",
                known_news_sentiment="avg(sentiment_compound) FILTER (WHERE known_article)",
                known_posts="count_if(known_post)",
                known_score="coalesce(sum(score) FILTER (WHERE known_post), 0)",
                known_post_sentiment="avg(sentiment_compound) FILTER (WHERE known_post)",
            )
        )
        .filter("news_articles + reddit_posts > 0")
    )


def sentiment_backtest(
    prices: DataFrame, sentiment: DataFrame, min_sentiment: float = 0.05
) -> DataFrame:
    """Backtest holding each day's priced coins with positive news sentiment against holding all priced coins.

    ``sentiment`` is the output of :func:`sentiment_as_known`. A missing next-day return counts as 0, so
    future prices never affect the holdings. Transaction costs are ignored. The cumulative windows are unpartitioned
    but cover only one row per day.
    """
    is_held = f"known_news_sentiment >= {min_sentiment - _EPSILON}D"
    next_return = "coalesce(next_return, 0)"
    cumulative_window = "OVER (ORDER BY market_date)"
    return (
        with_returns(prices)
        .filter("valid_close IS NOT NULL")
        .join(
            sentiment.select("coin_id", "market_date", "known_news_sentiment"),
            ["coin_id", "market_date"],
            "left",
        )
        .groupBy("market_date")
        .agg(
            *aliased_exprs(
                priced_coins="count(*)",
                held_coins=f"count_if({is_held})",
                strategy_return=f"coalesce(avg({next_return}) FILTER (WHERE {is_held}), 0)",
                benchmark_return=f"avg({next_return})",
            )
        )
        .withColumns(
            {
                f"{portfolio}_value": F.product(1 + F.col(f"{portfolio}_return")).over(
                    Window.orderBy("market_date")
                )
                for portfolio in ("strategy", "benchmark")
            }
        )
        .withColumn(
            "drawdown",
            F.expr(
                f"1 - strategy_value / greatest(1, max(strategy_value) {cumulative_window})"
            ),
        )
    )


def compute_market_beta(prices: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Fit an OLS regression of each coin's daily return on the market return, weighted by previous-day market cap."""
    weighted = with_returns(prices).withColumn(
        "weight", F.expr(f"max(market_cap_usd) {_day_range_window(-1, -1)}")
    )
    returns = materialize(
        weighted.filter("return_1d IS NOT NULL").select(
            "coin_id", "market_date", "return_1d", "weight"
        )
    )
    constituents = returns.filter("weight > 0")
    market = constituents.groupBy("market_date").agg(
        *aliased_exprs(market="sum(weight * return_1d) / sum(weight)")
    )
    can_fit = f"count(*) >= {min_pairs} AND max(market) - min(market) > {_EPSILON}"
    has_variance = f"max(return_1d) - min(return_1d) > {_EPSILON}"
    return (
        returns.join(
            F.broadcast(market), "market_date"
        )  # Safe to broadcast: one row per day.
        .groupBy("coin_id")
        .agg(
            *aliased_exprs(
                pairs="count(*)",
                beta=f"if({can_fit}, regr_slope(return_1d, market), NULL)",
                alpha=f"if({can_fit}, regr_intercept(return_1d, market), NULL)",
                r_squared=f"if({can_fit} AND {has_variance}, least(regr_r2(return_1d, market), 1), NULL)",
            )
        )
    )


def _ingest_day() -> Column:
    return utc_day(F.col("ingested_at"))
