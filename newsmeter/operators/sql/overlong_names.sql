-- Staged names over 50 characters.
SELECT entity_nm, entity_type, CAST(count(*) AS BIGINT) AS rows, CAST(length(entity_nm) AS INTEGER) AS name_length
FROM stg_news WHERE length(entity_nm) > 50 GROUP BY entity_nm, entity_type
