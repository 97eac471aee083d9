-- Staged names a typed exclusion removes at load.
SELECT s.entity_nm, s.entity_type, r.entity_name AS rule_name, CAST(count(*) AS BIGINT) AS rows
FROM stg_news s JOIN exclusion_rules r
  ON upper(replace(r.entity_name, 'ß', 'SS')) = upper(replace(s.entity_nm, 'ß', 'SS'))
 AND r.entity_type_id = s.entity_type
GROUP BY ALL
