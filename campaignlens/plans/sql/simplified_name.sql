-- Normalized first-plus-last name key.
SELECT id, regexp_replace(lower(trim(first_name)), '[^a-z]', '', 'g') || regexp_replace(lower(trim(last_name)), '[^a-z]', '', 'g') AS value FROM entities
