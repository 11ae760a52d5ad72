-- Calendar dates of logbook times.
SELECT id, CAST(created_at AS DATE) AS created_date, CAST(updated_at AS DATE) AS updated_date FROM taggable_logbook
