-- Staged names that are synonym aliases.
SELECT s.entity_nm, s.entity_type, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT upper(replace(r.entity_nm, 'ß', 'SS'))) FROM synonym_rules r
             WHERE upper(replace(r.synonim_entity_nm, 'ß', 'SS')) = upper(replace(s.entity_nm, 'ß', 'SS'))) AS BIGINT) AS canonicals
FROM stg_news s
WHERE upper(replace(s.entity_nm, 'ß', 'SS')) IN (SELECT upper(replace(synonim_entity_nm, 'ß', 'SS')) FROM synonym_rules)
GROUP BY s.entity_nm, s.entity_type
