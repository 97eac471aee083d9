-- One fact per link with article date and source, entity name and type.
SELECT x.news_id, x.entity_id, n.news_date, n.news_src_id, e.entity_name, e.entity_type_id
FROM news_x_entity x JOIN news n ON n.news_id = x.news_id JOIN entity e ON e.entity_id = x.entity_id
