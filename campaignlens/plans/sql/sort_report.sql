-- Members of one campaign in last, first name order.
WITH
{{settings}}
SELECT ce.entity_id, e.first_name, e.last_name
FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
WHERE ce.campaign_id = (SELECT campaign_id FROM s)
ORDER BY e.last_name NULLS LAST, e.first_name NULLS LAST
