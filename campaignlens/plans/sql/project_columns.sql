-- Person columns renamed and repeated for a lookup export.
SELECT id AS entity_id, interact_id, first_name, last_name, interact_id AS interact_id_for_lookups,
       'entities' AS source
FROM entities
