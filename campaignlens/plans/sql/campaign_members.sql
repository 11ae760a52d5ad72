-- Members of one campaign with their membership fields.
WITH
{{settings}}
SELECT ce.entity_id, e.interact_id, e.first_name, e.middle_name, e.last_name, e.nickname, e.suffix,
       ce.created_at, ce.latest_assessment_level
FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
WHERE ce.campaign_id = (SELECT campaign_id FROM s)
