-- Weekly card signings of one campaign's members: first cards per week, the running
-- total (earlier signers included), distinct members and the signed share.
WITH
{{settings}},
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM s, generate_series(CAST(date_trunc('week', s.start_date) AS TIMESTAMP),
                            CAST(s.as_of AS TIMESTAMP), INTERVAL 7 DAY) AS g(w)
),
members AS (
    SELECT DISTINCT ce.entity_id
    FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
    WHERE ce.campaign_id = (SELECT campaign_id FROM s)
),
first_cards AS (
    SELECT l.taggable_id AS person, min(n.note_date) AS first_card
    FROM taggable_logbook l
    JOIN tags t ON t.id = l.tag_id
    JOIN entities e ON e.id = l.taggable_id
    JOIN note_dates n ON n.owner_id = l.id
    WHERE t.tag_category_id = (SELECT card FROM s)
      AND l.campaign_id = (SELECT campaign_id FROM s)
      AND l.deleted_at IS NULL
    GROUP BY l.taggable_id
),
signers AS (
    SELECT f.person, f.first_card
    FROM first_cards f JOIN members m ON m.entity_id = f.person
    WHERE f.first_card IS NOT NULL
)
SELECT
    w.week_start,
    (SELECT count(*) FROM signers x
     WHERE x.first_card >= w.week_start AND x.first_card < w.week_start + 7) AS new_signers,
    (SELECT count(*) FROM signers x WHERE x.first_card < w.week_start + 7) AS signed_total,
    (SELECT count(*) FROM members) AS members,
    CASE WHEN (SELECT count(*) FROM members) > 0
         THEN (SELECT count(*) FROM signers x WHERE x.first_card < w.week_start + 7)
              / (SELECT count(*) FROM members) END AS signed_share
FROM weeks w
ORDER BY w.week_start
