-- Trailing totals for every key with a count in the month window of each date.
WITH daily AS ({daily_mentions}),
spine AS (
    SELECT CAST(d AS DATE) AS actual_date
    FROM (SELECT min(news_date) AS lo, max(news_date) AS hi FROM news) b,
         range(b.lo, b.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.actual_date, q.news_src_id, q.entity_type_id, q.entity_id,
       CAST(sum(CASE WHEN q.news_date = s.actual_date THEN q.mention_qnt END) AS BIGINT) AS daily_qnt,
       CAST(sum(CASE WHEN q.news_date >= s.actual_date - 7 THEN q.mention_qnt END) AS BIGINT) AS weekly_qnt,
       CAST(sum(q.mention_qnt) AS BIGINT) AS monthly_qnt
FROM spine s JOIN daily q ON q.news_date BETWEEN s.actual_date - 30 AND s.actual_date
GROUP BY ALL
