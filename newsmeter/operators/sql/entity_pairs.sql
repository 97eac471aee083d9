-- Entities named in the same articles, from the facts that the daily counts use.
WITH ids AS (
  SELECT DISTINCT a.entity_id AS alias_id, c.entity_id AS canonical_id
  FROM synonym_rules s
  JOIN entity c ON c.entity_name = upper(s.entity_nm)
  JOIN entity a ON a.entity_name = upper(s.synonim_entity_nm)),
named AS (
  SELECT DISTINCT n.news_id, n.news_date, coalesce(i.canonical_id, e.entity_id) AS entity_id
  FROM news_x_entity x
  JOIN news n USING (news_id)
  JOIN entity e USING (entity_id)
  LEFT JOIN ids i ON i.alias_id = e.entity_id),
kept AS (
  SELECT * FROM named WHERE entity_id NOT IN (
    SELECT entity_id FROM entity WHERE entity_name IN (SELECT upper(entity_name) FROM exclusion_rules)))
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS articles,
       min(a.news_date) AS first_date, max(a.news_date) AS last_date
FROM kept a JOIN kept b ON a.news_id = b.news_id AND a.entity_id < b.entity_id
GROUP BY ALL
