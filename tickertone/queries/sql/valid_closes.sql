-- The daily closes that are plausible prices.
SELECT coin_id, market_date, close_price_usd AS valid_close, market_cap_usd
FROM daily_prices
WHERE close_price_usd > 0 AND close_price_usd <= 10000000
