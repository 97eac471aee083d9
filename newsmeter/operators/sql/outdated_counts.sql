-- Daily counts as of two days after each date, compared with the counts of today.
WITH moves AS (
  SELECT c.entity_id AS canonical_id, a.entity_id AS alias_id,
         CAST(greatest(s.load_time, c.load_time, a.load_time) AS DATE) AS since
  FROM synonym_rules s
  JOIN entity c ON c.entity_name = upper(replace(s.entity_nm, 'ß', 'SS'))
  JOIN entity a ON a.entity_name = upper(replace(s.synonim_entity_nm, 'ß', 'SS'))),
drops AS (
  SELECT e.entity_id, CAST(x.load_time AS DATE) AS since
  FROM exclusion_rules x JOIN entity e ON e.entity_name = upper(replace(x.entity_name, 'ß', 'SS'))),
facts AS (
  SELECT n.news_date, n.news_src_id, e.entity_id, e.entity_type_id,
         CAST(greatest(x.load_time, n.load_time, e.load_time) AS DATE) AS since
  FROM news_x_entity x JOIN news n USING (news_id) JOIN entity e USING (entity_id)),
views AS (
  SELECT news_date, DATE '9999-12-31' AS seen_on, FALSE AS published FROM (SELECT DISTINCT news_date FROM news)
  UNION ALL
  SELECT news_date, news_date + 2, TRUE FROM (SELECT DISTINCT news_date FROM news)),
resolved AS (
  SELECT v.published, v.seen_on, f.news_date, f.news_src_id, coalesce(m.canonical_id, f.entity_id) AS entity_id, f.entity_type_id
  FROM facts f
  JOIN views v ON v.news_date = f.news_date AND f.since <= v.seen_on
  LEFT JOIN moves m ON m.alias_id = f.entity_id AND m.since <= v.seen_on)
SELECT news_date, news_src_id, r.entity_id, entity_type_id,
       count(*) FILTER (WHERE published) AS published_qnt, count(*) FILTER (WHERE NOT published) AS current_qnt
FROM resolved r
WHERE NOT EXISTS (SELECT 1 FROM drops d WHERE d.entity_id = r.entity_id AND d.since <= r.seen_on)
GROUP BY ALL
HAVING published_qnt <> current_qnt
