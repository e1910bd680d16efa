-- Each coin's daily news sentiment, next to the change on its next day with news.
SELECT coin_id, market_date, close_price_usd, news_articles,
       round(news_sentiment_avg + sign(news_sentiment_avg) * 1e-9, 3) AS news_sentiment,
       round(next_change + sign(next_change) * 1e-9, 2) AS next_day_change_pct
FROM (
    SELECT today.*, 100 * later.price_change_pct_1d AS next_change
    FROM (FROM fct_coin_daily WHERE news_articles > 0) AS today
    ASOF LEFT JOIN (FROM fct_coin_daily WHERE news_articles > 0) AS later
        ON later.coin_id = today.coin_id AND today.market_date < later.market_date
)
ORDER BY market_date DESC, news_articles DESC
