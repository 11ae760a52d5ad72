-- People with a live exit per week on the full Monday calendar.
WITH
{{settings}},
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM s, generate_series(CAST(date_trunc('week', s.start_date) AS TIMESTAMP),
                            CAST(s.as_of AS TIMESTAMP), INTERVAL 7 DAY) AS g(w)
),
counts AS (
    SELECT CAST(date_trunc('week', l.created_at) AS DATE) AS week_start, count(DISTINCT l.taggable_id) AS n
    FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
    WHERE t.tag_category_id = (SELECT not_in_unit FROM s) AND l.campaign_id = (SELECT campaign_id FROM s) AND l.deleted_at IS NULL
    GROUP BY 1
)
SELECT w.week_start, CAST(coalesce(c.n, 0) AS BIGINT) AS exits
FROM weeks w LEFT JOIN counts c ON c.week_start = w.week_start
ORDER BY w.week_start
