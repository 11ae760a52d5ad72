-- Lower-cased, trimmed last names.
SELECT id, lower(trim(last_name)) AS value FROM entities
