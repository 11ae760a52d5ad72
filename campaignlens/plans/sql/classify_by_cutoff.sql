-- Memberships labelled before or after the cutoff.
WITH
{{settings}}
SELECT entity_id, CAST(created_at AS DATE) AS added_date,
       CASE WHEN CAST(created_at AS DATE) < (SELECT cutoff_date FROM s) THEN 'Before Filing' ELSE 'After Filing' END AS label
FROM campaigns_entities WHERE campaign_id = (SELECT campaign_id FROM s)
