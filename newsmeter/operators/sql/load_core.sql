-- All links after one load of the staged batch, by natural key.
WITH stg AS (SELECT *, upper(replace(entity_nm, 'ß', 'SS')) AS n FROM stg_news),
new_entities AS (
    SELECT DISTINCT n AS entity_name, entity_type AS entity_type_id FROM stg
    WHERE length(entity_nm) <= 50
      AND entity_type IN (SELECT entity_type_id FROM entity_types)
      AND NOT EXISTS (SELECT 1 FROM exclusion_rules r WHERE upper(replace(r.entity_name, 'ß', 'SS')) = stg.n
                      AND r.entity_type_id = stg.entity_type)
      AND n NOT IN (SELECT upper(replace(synonim_entity_nm, 'ß', 'SS')) FROM synonym_rules)
    EXCEPT SELECT entity_name, entity_type_id FROM entity
), ent AS (
    SELECT entity_name, entity_type_id, 'old' || entity_id AS eid FROM entity
    UNION ALL SELECT entity_name, entity_type_id, 'new' || entity_name || '|' || entity_type_id FROM new_entities
), new_news AS (
    SELECT DISTINCT CAST(news_datetime AT TIME ZONE 'UTC' AS DATE) AS news_date, news_src AS news_src_id,
           news_uid AS news_external_uid
    FROM stg_news
    WHERE news_src IN (SELECT news_src_id FROM news_sources)
      AND (news_uid IS NULL OR news_uid NOT IN (SELECT news_external_uid FROM news WHERE news_external_uid IS NOT NULL))
), art AS (
    SELECT news_date, news_src_id, news_external_uid, 'old' || news_id AS nid FROM news
    UNION ALL SELECT news_date, news_src_id, news_external_uid,
                     'new' || news_date || '|' || news_src_id || '|' || coalesce(news_external_uid, '<null>') FROM new_news
), res AS (
    SELECT DISTINCT s.news_uid, s.entity_type, coalesce(upper(replace(r.entity_nm, 'ß', 'SS')), s.n) AS resolved
    FROM stg s LEFT JOIN synonym_rules r ON upper(replace(r.synonim_entity_nm, 'ß', 'SS')) = s.n
    WHERE s.news_uid IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM exclusion_rules x WHERE upper(replace(x.entity_name, 'ß', 'SS')) = s.n
                      AND x.entity_type_id = s.entity_type)
), new_links AS (
    SELECT DISTINCT a.nid, e.eid
    FROM res JOIN art a ON a.news_external_uid = res.news_uid
    JOIN ent e ON e.entity_name = res.resolved AND e.entity_type_id = res.entity_type
), links AS (
    SELECT 'old' || news_id AS nid, 'old' || entity_id AS eid FROM news_x_entity
    UNION ALL
    SELECT nid, eid FROM new_links nl
    WHERE NOT EXISTS (SELECT 1 FROM news_x_entity x
                      WHERE 'old' || x.news_id = nl.nid AND 'old' || x.entity_id = nl.eid)
)
SELECT a.news_date, a.news_src_id, a.news_external_uid, e.entity_name, e.entity_type_id
FROM links l LEFT JOIN art a ON a.nid = l.nid LEFT JOIN ent e ON e.eid = l.eid
