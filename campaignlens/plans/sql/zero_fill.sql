-- Live exit rows per campaign, zero where none.
WITH
{{settings}},
counts AS (
    SELECT l.campaign_id, count(*) AS n
    FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
    WHERE t.tag_category_id = (SELECT not_in_unit FROM s) AND l.deleted_at IS NULL
    GROUP BY l.campaign_id
)
SELECT c.id AS campaign_id, CAST(coalesce(n.n, 0) AS BIGINT) AS exits
FROM campaigns c LEFT JOIN counts n ON n.campaign_id = c.id
