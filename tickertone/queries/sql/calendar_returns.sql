-- Each valid close with its change from the previous and to the next calendar day.
SELECT today.*, today.valid_close / yesterday.valid_close - 1 AS return_1d,
       tomorrow.valid_close / today.valid_close - 1 AS next_return
FROM valid_closes AS today
LEFT JOIN valid_closes AS yesterday
    ON yesterday.coin_id = today.coin_id AND yesterday.market_date = today.market_date - 1
LEFT JOIN valid_closes AS tomorrow
    ON tomorrow.coin_id = today.coin_id AND tomorrow.market_date = today.market_date + 1
