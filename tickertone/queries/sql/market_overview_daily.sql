-- The whole market's size, breadth, leading coin and news mood per day.
SELECT market_date, coalesce(COLUMNS('priced_coins|advancers|decliners'), 0), total_market_cap_usd, top_coin_id,
       top_cap / total_market_cap_usd AS top_coin_share, coalesce(articles, 0) AS articles, net_sentiment
FROM (SELECT market_date FROM daily_prices UNION SELECT news_date FROM fct_market_sentiment_daily)
LEFT JOIN (
    SELECT market_date, count(*) AS priced_coins,
           count(*) FILTER (return_1d > 0) AS advancers, count(*) FILTER (return_1d < 0) AS decliners,
           sum(market_cap_usd) FILTER (market_cap_usd > 0) AS total_market_cap_usd,
           first(coin_id ORDER BY market_cap_usd DESC, coin_id) FILTER (market_cap_usd > 0) AS top_coin_id,
           max(market_cap_usd) AS top_cap
    FROM calendar_returns
    GROUP BY market_date
) USING (market_date)
LEFT JOIN (
    SELECT news_date AS market_date, sum(articles)::BIGINT AS articles,
           sum(positive_articles - negative_articles) / sum(articles) AS net_sentiment
    FROM fct_market_sentiment_daily
    GROUP BY news_date
) USING (market_date)
WHERE market_date IS NOT NULL
