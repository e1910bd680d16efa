-- Daily facts of coins that the dimension lacks.
SELECT coin_id, market_date, news_articles, reddit_posts FROM fct_coin_daily ANTI JOIN dim_coins USING (coin_id)
