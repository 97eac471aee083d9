-- Staged mentions of a missing or unregistered type.
SELECT entity_type, entity_nm, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT news_uid) AS BIGINT) AS articles
FROM stg_news
WHERE entity_type IS NULL OR entity_type NOT IN (SELECT entity_type_id FROM entity_types)
GROUP BY entity_type, entity_nm
