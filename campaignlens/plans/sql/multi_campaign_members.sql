-- Members of the listed campaigns with campaign names.
WITH
{{settings}}
SELECT ce.entity_id, e.interact_id, e.first_name, e.middle_name, e.last_name, e.nickname,
       ce.latest_assessment_level, c.name AS campaign_name, c.id AS campaign_id
FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id JOIN campaigns c ON c.id = ce.campaign_id
WHERE ce.campaign_id IN (SELECT campaign_id FROM listed)
