-- Membership rows of the listed campaigns.
WITH
{{settings}}
SELECT entity_id, campaign_id, created_at, latest_assessment_level FROM campaigns_entities
WHERE campaign_id IN (SELECT campaign_id FROM listed)
