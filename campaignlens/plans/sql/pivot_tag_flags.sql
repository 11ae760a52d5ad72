-- Greatest live do-not-contact and exit tag name per person.
WITH
{{settings}}
SELECT l.taggable_id AS entity_id,
    max(t.name) FILTER (WHERE t.tag_category_id = (SELECT do_not_contact FROM s)) AS do_not_contact,
    max(t.name) FILTER (WHERE t.tag_category_id = (SELECT not_in_unit FROM s)) AS not_in_unit
FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
WHERE l.deleted_at IS NULL AND l.campaign_id IN (SELECT campaign_id FROM listed)
  AND t.tag_category_id IN ((SELECT do_not_contact FROM s), (SELECT not_in_unit FROM s))
GROUP BY l.taggable_id
