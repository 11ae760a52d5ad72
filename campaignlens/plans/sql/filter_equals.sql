-- Logbook rows of one campaign with the hire-date tag.
WITH
{{settings}}
SELECT id, taggable_id, tag_id, campaign_id, created_at, updated_at, deleted_at, created_by
FROM taggable_logbook WHERE campaign_id = (SELECT campaign_id FROM s) AND tag_id = (SELECT hire_tag FROM s)
