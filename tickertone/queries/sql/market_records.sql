-- One record per coin object in each usable market response. A value's JSON text casts only if it is a number.
SELECT coin ->> 'id' AS coin_id, coin ->> 'symbol' AS symbol, coin ->> 'name' AS name,
       try_cast(regexp_extract((coin -> 'market_cap_rank')::VARCHAR, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)
           AS market_cap_rank,
       try_cast((coin -> 'current_price')::VARCHAR AS DOUBLE) AS current_price,
       try_cast((coin -> 'market_cap')::VARCHAR AS DOUBLE) AS market_cap,
       try_cast((coin -> 'total_volume')::VARCHAR AS DOUBLE) AS total_volume,
       try_cast((coin -> 'high_24h')::VARCHAR AS DOUBLE) AS high_24h,
       try_cast((coin -> 'low_24h')::VARCHAR AS DOUBLE) AS low_24h,
       try_cast((coin -> 'price_change_percentage_24h')::VARCHAR AS DOUBLE) AS price_change_percentage_24h,
       try_cast((coin -> 'circulating_supply')::VARCHAR AS DOUBLE) AS circulating_supply,
       coin ->> 'last_updated' AS last_updated, run_id AS _run_id
FROM (
    SELECT run_id, unnest(json_extract(try_cast(body AS JSON), '$[*]')) AS coin
    FROM (SELECT DISTINCT * FROM market_payloads WHERE status < 400)
)
WHERE json_type(coin) = 'OBJECT'
