-- One-hop canonical names of each folded staged name and type.
WITH n AS (SELECT DISTINCT upper(replace(entity_nm, 'ß', 'SS')) AS entity_name, entity_type
           FROM stg_news WHERE entity_nm IS NOT NULL)
SELECT DISTINCT n.entity_name, n.entity_type, coalesce(upper(replace(r.entity_nm, 'ß', 'SS')), n.entity_name) AS resolved_name
FROM n LEFT JOIN synonym_rules r ON upper(replace(r.synonim_entity_nm, 'ß', 'SS')) = n.entity_name
