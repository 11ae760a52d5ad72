-- Members' live hire-date tags in any campaign with note dates.
WITH
{{settings}}
SELECT e.id, e.interact_id, e.first_name, e.last_name, l.id AS logbook_id, n.note_date AS hire_date
FROM campaigns_entities ce
JOIN entities e ON e.id = ce.entity_id
JOIN taggable_logbook l ON l.taggable_id = e.id
JOIN tags t ON t.id = l.tag_id
LEFT JOIN note_dates n ON n.owner_id = l.id
WHERE ce.campaign_id = (SELECT campaign_id FROM s) AND t.id = (SELECT hire_tag FROM s) AND l.deleted_at IS NULL
