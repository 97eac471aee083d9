-- Articles dated before their load date minus two days.
SELECT news_id, news_date, CAST(load_time AS DATE) AS load_date,
       CAST(CAST(load_time AS DATE) - news_date AS INTEGER) AS lag_days, CAST(news_date + 30 AS DATE) AS backfill_end
FROM news WHERE news_date < CAST(load_time AS DATE) - 2
