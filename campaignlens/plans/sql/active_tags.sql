-- Live do-not-contact and exit tags in the listed campaigns.
WITH
{{settings}}
SELECT l.id AS logbook_id, l.taggable_id, l.campaign_id, l.tag_id, t.name AS tag_name, t.tag_category_id,
       l.created_at, l.updated_at, l.created_by
FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
WHERE l.deleted_at IS NULL AND l.campaign_id IN (SELECT campaign_id FROM listed)
  AND t.tag_category_id IN ((SELECT do_not_contact FROM s), (SELECT not_in_unit FROM s))
