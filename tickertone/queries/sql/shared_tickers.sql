-- The coins that share their current ticker, with the largest of them.
SELECT symbol, coin_id, name, latest_market_cap_usd, count(*) OVER (PARTITION BY symbol) AS coins_sharing,
       first_value(coin_id) OVER (PARTITION BY symbol ORDER BY coalesce(latest_market_cap_usd, 0) DESC, coin_id)
           AS likely_coin_id
FROM dim_coins
WHERE symbol != ''
QUALIFY coins_sharing > 1
