-- Links after all articles of one uid became the one that was loaded first.
WITH kept AS (
  SELECT news_id, CASE WHEN news_external_uid IS NULL THEN news_id
                       ELSE first_value(news_id) OVER (PARTITION BY news_external_uid ORDER BY load_time, news_id) END AS kept_id
  FROM news)
SELECT coalesce(k.kept_id, x.news_id) AS news_id, x.entity_id, min(x.load_time) AS load_time
FROM news_x_entity x LEFT JOIN kept k USING (news_id)
GROUP BY ALL
