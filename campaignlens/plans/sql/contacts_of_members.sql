-- Email rows of members of the listed campaigns.
WITH
{{settings}},
members AS (
    SELECT DISTINCT ce.entity_id FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
    WHERE ce.campaign_id IN (SELECT campaign_id FROM listed)
)
SELECT id, owner_id, email, status, created_at FROM emails WHERE owner_id IN (SELECT entity_id FROM members)
