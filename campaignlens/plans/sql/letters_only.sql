-- Last names with every character outside a-z deleted.
SELECT id, regexp_replace(last_name, '[^a-z]', '', 'g') AS value FROM entities
