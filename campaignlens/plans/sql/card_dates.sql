-- Notes on live card tags of one campaign, read as dates.
WITH
{{settings}},
cards AS (
    SELECT n.id AS note_id, l.id AS logbook_id, e.id AS entity_id, e.interact_id, n.note_date AS card_date
    FROM taggable_logbook l
    JOIN tags t ON t.id = l.tag_id
    JOIN entities e ON e.id = l.taggable_id
    JOIN note_dates n ON n.owner_id = l.id
    WHERE t.tag_category_id = (SELECT card FROM s) AND l.campaign_id = (SELECT campaign_id FROM s) AND l.deleted_at IS NULL
)
SELECT note_id, logbook_id, entity_id, interact_id, card_date FROM cards
