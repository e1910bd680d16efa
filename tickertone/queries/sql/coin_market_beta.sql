-- The line of each coin's daily return on that of the market, weighted by the caps of the day before.
WITH market AS (
    SELECT today.market_date, sum(today.return_1d * earlier.market_cap_usd) / sum(earlier.market_cap_usd) AS x
    FROM calendar_returns AS today
    JOIN daily_prices AS earlier ON earlier.coin_id = today.coin_id AND earlier.market_date = today.market_date - 1
    WHERE today.return_1d IS NOT NULL AND earlier.market_cap_usd > 0
    GROUP BY ALL
), lines AS (
    SELECT coin_id, count(*) AS pairs, count(*) >= 3 AND max(x) - min(x) > 1e-9 AS defined,
           max(return_1d) - min(return_1d) > 1e-9 AS varies, regr_slope(return_1d, x) AS slope,
           regr_intercept(return_1d, x) AS intercept, regr_r2(return_1d, x) AS fit
    FROM calendar_returns JOIN market USING (market_date)
    WHERE return_1d IS NOT NULL
    GROUP BY coin_id
)
SELECT coin_id, pairs, if(defined, slope, NULL) AS beta, if(defined, intercept, NULL) AS alpha,
       if(defined AND varies, fit, NULL) AS r_squared
FROM lines
