-- Article uids stored more than once.
SELECT news_external_uid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT news_date) AS BIGINT) AS dates,
       CAST(count(DISTINCT news_src_id) AS BIGINT) AS sources, min(news_date) AS first_date, max(news_date) AS last_date
FROM news GROUP BY news_external_uid HAVING count(*) > 1
