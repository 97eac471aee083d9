-- Facts re-attributed by synonyms at count time, per alias and canonical id.
SELECT n.news_date, n.news_src_id, e.entity_id AS alias_id, c.entity_id AS canonical_id, e.entity_type_id,
       CAST(count(*) AS BIGINT) AS moved_qnt
FROM news_x_entity x
JOIN news n ON n.news_id = x.news_id
JOIN entity e ON e.entity_id = x.entity_id
JOIN synonym_rules r ON upper(replace(r.synonim_entity_nm, 'ß', 'SS')) = e.entity_name
JOIN entity c ON c.entity_name = upper(replace(r.entity_nm, 'ß', 'SS'))
GROUP BY ALL
