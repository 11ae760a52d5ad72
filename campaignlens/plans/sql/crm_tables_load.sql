-- Rows per CRM table, repeats included.
SELECT 'campaigns' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM campaigns
UNION ALL SELECT 'tag_categories', count(*) FROM tag_categories
UNION ALL SELECT 'tags', count(*) FROM tags
UNION ALL SELECT 'entities', count(*) FROM entities
UNION ALL SELECT 'campaigns_entities', count(*) FROM campaigns_entities
UNION ALL SELECT 'taggable_logbook', count(*) FROM taggable_logbook
UNION ALL SELECT 'global_notes', count(*) FROM global_notes
UNION ALL SELECT 'emails', count(*) FROM emails
UNION ALL SELECT 'phone_numbers', count(*) FROM phone_numbers
