-- Member rows with the cutoff date attached.
WITH
{{settings}}
SELECT ce.entity_id, CAST(ce.created_at AS DATE) AS added_date, (SELECT cutoff_date FROM s) AS cutoff_date
FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
WHERE ce.campaign_id = (SELECT campaign_id FROM s)
