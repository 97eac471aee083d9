-- Daily counts with display names.
SELECT d.news_date, s.news_src_name, t.entity_type_name, e.entity_name, d.mention_qnt
FROM ({daily_mentions}) d
JOIN entity e ON e.entity_id = d.entity_id
JOIN entity_types t ON t.entity_type_id = d.entity_type_id
JOIN news_sources s ON s.news_src_id = d.news_src_id
