-- Monday on or before each logbook row's creation date.
SELECT id, CAST(date_trunc('week', created_at) AS DATE) AS week_start FROM taggable_logbook
