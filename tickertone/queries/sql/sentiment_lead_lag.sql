-- Per coin and channel, the correlation of sentiment with the return up to three days later or earlier.
SELECT mood.coin_id, channel, (move.market_date - mood.market_date)::INTEGER AS lag_days, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND max(sentiment) - min(sentiment) > 1e-9 AND max(return_1d) - min(return_1d) > 1e-9
            THEN corr(sentiment, return_1d) END AS correlation
FROM (
    SELECT coin_id, market_date, 'news' AS channel, news_sentiment_avg AS sentiment FROM coin_day_returns
    UNION ALL
    SELECT coin_id, market_date, 'posts', reddit_sentiment_avg FROM coin_day_returns
) AS mood
JOIN coin_day_returns AS move ON move.coin_id = mood.coin_id AND abs(move.market_date - mood.market_date) <= 3
WHERE sentiment IS NOT NULL AND return_1d IS NOT NULL
GROUP BY 1, 2, 3
