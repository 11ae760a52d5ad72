-- Distinct people with a live exit per week.
WITH
{{settings}}
SELECT CAST(date_trunc('week', l.created_at) AS DATE) AS week_start, count(DISTINCT l.taggable_id) AS total
FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
WHERE t.tag_category_id = (SELECT not_in_unit FROM s) AND l.campaign_id = (SELECT campaign_id FROM s) AND l.deleted_at IS NULL
GROUP BY 1
