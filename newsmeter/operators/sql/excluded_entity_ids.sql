-- Entities named by any exclusion rule, whatever the rule's type.
SELECT entity_id, entity_name, entity_type_id FROM entity
WHERE entity_name IN (SELECT upper(replace(entity_name, 'ß', 'SS')) FROM exclusion_rules)
