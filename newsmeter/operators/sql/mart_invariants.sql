-- Correct marts break no law, so the expected result is empty.
SELECT CAST(NULL AS VARCHAR) AS "check", CAST(NULL AS DATE) AS actual_date, CAST(NULL AS VARCHAR) AS news_src_id,
       CAST(NULL AS VARCHAR) AS entity_type_id, CAST(NULL AS BIGINT) AS entity_id
WHERE false
