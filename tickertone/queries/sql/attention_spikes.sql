-- Days with at least five mentions and three times the prior week's daily mean.
SELECT * FROM (
    SELECT coin_id, market_date, news_articles + reddit_posts AS mentions,
           (SELECT coalesce(sum(news_articles + reddit_posts), 0)::BIGINT FROM coin_day_returns
            WHERE coin_id = today.coin_id AND today.market_date - market_date BETWEEN 1 AND 7) AS prior_mentions,
           return_1d, next_return
    FROM coin_day_returns AS today
    WHERE EXISTS (FROM coin_day_returns WHERE coin_id = today.coin_id AND today.market_date - market_date >= 7)
)
WHERE mentions >= 5 AND 7 * mentions >= 3 * prior_mentions
