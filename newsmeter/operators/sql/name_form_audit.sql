-- Dictionary forms with several entries or repeated lines.
SELECT form, CAST(count(DISTINCT (normal, entity_type)) AS BIGINT) AS entries,
       CAST(count(DISTINCT entity_type) AS BIGINT) AS types, CAST(count(*) AS BIGINT) AS lines
FROM name_forms GROUP BY form
HAVING count(DISTINCT (normal, entity_type)) > 1 OR count(*) > count(DISTINCT (normal, entity_type))
