-- The three-day recount ending 2026-09-30: the daily counts of those dates.
SELECT news_date, news_src_id, entity_id, entity_type_id, mention_qnt
FROM ({daily_mentions}) d
WHERE news_date BETWEEN DATE '2026-09-28' AND DATE '2026-09-30'
