-- First article date of every entity, and the source of the article of that date that was loaded first.
WITH ids AS (
  SELECT DISTINCT a.entity_id AS alias_id, c.entity_id AS canonical_id
  FROM synonym_rules s
  JOIN entity c ON c.entity_name = upper(s.entity_nm)
  JOIN entity a ON a.entity_name = upper(s.synonim_entity_nm)),
facts AS (
  SELECT coalesce(i.canonical_id, e.entity_id) AS entity_id, n.news_date, n.news_src_id,
         row_number() OVER (PARTITION BY coalesce(i.canonical_id, e.entity_id)
                            ORDER BY n.news_date, n.load_time, n.news_src_id) AS place
  FROM news_x_entity x
  JOIN news n USING (news_id)
  JOIN entity e USING (entity_id)
  LEFT JOIN ids i ON i.alias_id = e.entity_id)
SELECT e.entity_id, e.entity_name, e.entity_type_id, f.news_date AS first_date, f.news_src_id AS first_src
FROM entity e
LEFT JOIN facts f ON f.entity_id = e.entity_id AND f.place = 1
 AND NOT EXISTS (SELECT 1 FROM exclusion_rules r WHERE upper(r.entity_name) = e.entity_name)
