-- 'first last' and 'last, first'.
SELECT id, concat_ws(' ', first_name, last_name) AS full_name, concat_ws(', ', last_name, first_name) AS last_first
FROM entities
