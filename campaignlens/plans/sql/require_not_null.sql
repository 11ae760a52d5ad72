-- People with both first and last name.
SELECT id, interact_id, first_name, last_name FROM entities WHERE first_name IS NOT NULL AND last_name IS NOT NULL
