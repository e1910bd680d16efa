-- Bronze news rows that have an id, typed.
SELECT article_id, coin_id, feed, title, summary, link, try_cast(published_at AS TIMESTAMPTZ) AS published_at,
       sentiment_compound, sentiment_label, try_cast(_ingested_at AS TIMESTAMPTZ) AS ingested_at,
       coalesce(try_cast(published_at AS TIMESTAMPTZ), ingested_at) AS event_at
FROM raw_news
WHERE article_id IS NOT NULL
