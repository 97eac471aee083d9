-- Daily mention counts over the full article date range under today's rules:
-- alias facts move to every canonical entity of that name, excluded names drop.
WITH facts AS (
    SELECT n.news_date, n.news_src_id, e.entity_id, e.entity_type_id
    FROM news_x_entity x
    JOIN news n ON n.news_id = x.news_id
    JOIN entity e ON e.entity_id = x.entity_id
), id_map AS (
    SELECT c.entity_id AS canonical_id, a.entity_id AS alias_id
    FROM synonym_rules r
    JOIN entity c ON c.entity_name = upper(replace(r.entity_nm, 'ß', 'SS'))
    JOIN entity a ON a.entity_name = upper(replace(r.synonim_entity_nm, 'ß', 'SS'))
), resolved AS (
    SELECT f.news_date, f.news_src_id, coalesce(m.canonical_id, f.entity_id) AS entity_id, f.entity_type_id
    FROM facts f LEFT JOIN id_map m ON m.alias_id = f.entity_id
), excluded AS (
    SELECT entity_id FROM entity
    WHERE entity_name IN (SELECT upper(replace(entity_name, 'ß', 'SS')) FROM exclusion_rules)
)
SELECT news_date, news_src_id, entity_id, entity_type_id, CAST(count(*) AS BIGINT) AS mention_qnt
FROM resolved
WHERE entity_id NOT IN (SELECT entity_id FROM excluded)
GROUP BY news_date, news_src_id, entity_id, entity_type_id
