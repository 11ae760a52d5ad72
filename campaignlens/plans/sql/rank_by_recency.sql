-- Each owner's distinct usable emails numbered newest first.
WITH ranked AS (
    SELECT owner_id, email, last_seen,
        row_number() OVER (PARTITION BY owner_id ORDER BY last_seen DESC NULLS FIRST, email ASC NULLS LAST) AS rn
    FROM (SELECT owner_id, email, max(created_at) AS last_seen FROM emails WHERE status <> 'bad' GROUP BY owner_id, email)
)
SELECT owner_id, email, last_seen, rn FROM ranked
