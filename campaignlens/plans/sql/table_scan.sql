-- The logbook in its declared columns.
SELECT id, taggable_id, tag_id, campaign_id, created_at, updated_at, deleted_at, created_by FROM taggable_logbook
