-- Per member, distinct usable emails and phones.
WITH
{{settings}},
m AS (SELECT DISTINCT ce.entity_id FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id WHERE ce.campaign_id = (SELECT campaign_id FROM s)),
em AS (SELECT owner_id, count(DISTINCT coalesce(email, '<null>') || CASE WHEN email IS NULL THEN '0' ELSE '1' END) AS n FROM emails WHERE status <> 'bad' GROUP BY owner_id),
ph AS (SELECT owner_id, count(DISTINCT coalesce(number, '<null>') || CASE WHEN number IS NULL THEN '0' ELSE '1' END) AS n FROM phone_numbers WHERE status <> 'bad' GROUP BY owner_id)
SELECT m.entity_id, CAST(coalesce(em.n, 0) AS BIGINT) AS usable_emails, CAST(coalesce(ph.n, 0) AS BIGINT) AS usable_phones
FROM m LEFT JOIN em ON em.owner_id = m.entity_id LEFT JOIN ph ON ph.owner_id = m.entity_id
