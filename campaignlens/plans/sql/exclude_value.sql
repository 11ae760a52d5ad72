-- Email rows with a known status other than 'bad'.
SELECT id, owner_id, email, status, created_at FROM emails WHERE status <> 'bad'
