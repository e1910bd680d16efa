-- Each run's coins that can be searched for.
SELECT DISTINCT _run_id AS run_id, coin_id, name, symbol, format('"{}" OR {}', name, upper(symbol)) AS search_query
FROM market_records
WHERE coin_id != '' AND name != '' AND symbol != ''
