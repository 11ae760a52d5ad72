-- People with a live exit tag in one campaign.
WITH
{{settings}}
SELECT l.id AS logbook_id, e.id, e.interact_id, e.first_name, e.last_name, t.name AS tag_name,
       CAST(l.created_at AS DATE) AS tag_date
FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id JOIN entities e ON e.id = l.taggable_id
WHERE l.campaign_id = (SELECT campaign_id FROM s) AND t.tag_category_id = (SELECT not_in_unit FROM s) AND l.deleted_at IS NULL
