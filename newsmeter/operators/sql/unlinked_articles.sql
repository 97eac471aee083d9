-- Articles no link points at.
SELECT news_id, news_date, news_src_id, news_external_uid, news_external_uid IS NULL AS null_uid
FROM news WHERE news_id NOT IN (SELECT news_id FROM news_x_entity)
