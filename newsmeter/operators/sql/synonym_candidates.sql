-- Every pair of names of one type compared: all words of one occur in the other.
WITH names AS (
  SELECT entity_name, entity_type_id,
         list_sort(list_distinct(regexp_extract_all(replace(upper(entity_name), 'Ё', 'Е'), '[\p{L}\p{N}]+'))) AS words
  FROM (SELECT DISTINCT entity_name, entity_type_id FROM entity
        WHERE entity_name IS NOT NULL AND entity_type_id IS NOT NULL)),
articles AS (
  SELECT entity_name, entity_type_id, count(DISTINCT news_id) AS n
  FROM news_x_entity JOIN entity USING (entity_id) GROUP BY ALL)
SELECT a.entity_name AS name, b.entity_name AS fuller_name, a.entity_type_id,
       coalesce(x.n, 0) AS articles, coalesce(y.n, 0) AS fuller_articles,
       EXISTS (SELECT 1 FROM synonym_rules s
               WHERE (upper(s.entity_nm) = upper(a.entity_name) AND upper(s.synonim_entity_nm) = upper(b.entity_name))
                  OR (upper(s.entity_nm) = upper(b.entity_name) AND upper(s.synonim_entity_nm) = upper(a.entity_name))) AS has_rule
FROM names a
JOIN names b ON a.entity_type_id = b.entity_type_id AND a.entity_name <> b.entity_name
 AND len(a.words) > 0 AND list_has_all(b.words, a.words)
 AND (len(a.words) < len(b.words) OR a.entity_name < b.entity_name)
LEFT JOIN articles x ON x.entity_name = a.entity_name AND x.entity_type_id = a.entity_type_id
LEFT JOIN articles y ON y.entity_name = b.entity_name AND y.entity_type_id = b.entity_type_id
