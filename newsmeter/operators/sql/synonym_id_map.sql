-- Alias entity ids mapped to canonical entity ids by folded rule names, types ignored.
SELECT c.entity_id AS canonical_id, a.entity_id AS alias_id, a.entity_type_id AS alias_type,
       c.entity_type_id AS canonical_type
FROM synonym_rules r
JOIN entity c ON c.entity_name = upper(replace(r.entity_nm, 'ß', 'SS'))
JOIN entity a ON a.entity_name = upper(replace(r.synonim_entity_nm, 'ß', 'SS'))
