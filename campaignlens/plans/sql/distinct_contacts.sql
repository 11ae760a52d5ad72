-- Distinct usable email values per owner with the latest time seen.
SELECT owner_id, email, max(created_at) AS last_seen FROM emails WHERE status <> 'bad' GROUP BY owner_id, email
