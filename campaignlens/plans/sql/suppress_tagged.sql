-- Listed memberships of people without a live, named suppressing tag.
WITH
{{settings}},
sup AS (
    SELECT DISTINCT l.taggable_id AS entity_id
    FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
    WHERE l.deleted_at IS NULL AND l.campaign_id IN (SELECT campaign_id FROM listed)
      AND t.tag_category_id IN ((SELECT do_not_contact FROM s), (SELECT not_in_unit FROM s))
      AND t.name IS NOT NULL
)
SELECT ce.entity_id, c.id AS campaign_id, c.name AS campaign_name, ce.latest_assessment_level
FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id JOIN campaigns c ON c.id = ce.campaign_id
WHERE ce.campaign_id IN (SELECT campaign_id FROM listed) AND ce.entity_id NOT IN (SELECT entity_id FROM sup)
