-- Logbook rows that are not soft-deleted.
SELECT id, taggable_id, tag_id, campaign_id, created_at, updated_at, created_by FROM taggable_logbook
WHERE deleted_at IS NULL
