-- Weekly card signings of every campaign's members, each campaign with its own
-- cards and members.
WITH
{{settings}},
weeks AS (
    SELECT c.id AS campaign_id, CAST(w AS DATE) AS week_start
    FROM campaigns c, s, generate_series(CAST(date_trunc('week', s.start_date) AS TIMESTAMP),
                                         CAST(s.as_of AS TIMESTAMP), INTERVAL 7 DAY) AS g(w)
),
members AS (
    SELECT DISTINCT ce.campaign_id, ce.entity_id
    FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id
    WHERE ce.campaign_id IN (SELECT id FROM campaigns)
),
sizes AS (
    SELECT c.id AS campaign_id, count(m.entity_id) AS members
    FROM campaigns c LEFT JOIN members m ON m.campaign_id = c.id
    GROUP BY c.id
),
first_cards AS (
    SELECT l.campaign_id, l.taggable_id AS person, min(n.note_date) AS first_card
    FROM taggable_logbook l
    JOIN tags t ON t.id = l.tag_id
    JOIN entities e ON e.id = l.taggable_id
    JOIN note_dates n ON n.owner_id = l.id
    WHERE t.tag_category_id = (SELECT card FROM s) AND l.deleted_at IS NULL
    GROUP BY l.campaign_id, l.taggable_id
),
signers AS (
    SELECT f.campaign_id, f.person, f.first_card
    FROM first_cards f JOIN members m ON m.campaign_id = f.campaign_id AND m.entity_id = f.person
    WHERE f.first_card IS NOT NULL
),
counted AS (
    SELECT
        w.campaign_id,
        w.week_start,
        (SELECT count(*) FROM signers x WHERE x.campaign_id = w.campaign_id
           AND x.first_card >= w.week_start AND x.first_card < w.week_start + 7) AS new_signers,
        (SELECT count(*) FROM signers x WHERE x.campaign_id = w.campaign_id
           AND x.first_card < w.week_start + 7) AS signed_total
    FROM weeks w
)
SELECT k.campaign_id, k.week_start, k.new_signers, k.signed_total, z.members,
       CASE WHEN z.members > 0 THEN k.signed_total / z.members END AS signed_share
FROM counted k JOIN sizes z ON z.campaign_id = k.campaign_id
ORDER BY k.campaign_id, k.week_start
