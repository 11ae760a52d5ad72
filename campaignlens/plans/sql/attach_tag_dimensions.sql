-- Members widened by seven tag dimensions, every combination kept.
WITH
{{settings}},
live AS (
    SELECT l.taggable_id, t.tag_category_id AS cat, t.name, l.updated_at
    FROM taggable_logbook l JOIN tags t ON t.id = l.tag_id
    WHERE l.campaign_id = (SELECT campaign_id FROM s) AND l.deleted_at IS NULL
),
m AS (SELECT ce.entity_id FROM campaigns_entities ce JOIN entities e ON e.id = ce.entity_id WHERE ce.campaign_id = (SELECT campaign_id FROM s))
SELECT m.entity_id, dep_0.name AS department, wor_1.name AS work_area,
       cla_2.name AS classification, not_6.name AS not_in_unit,
       CAST(not_6.updated_at AS DATE) AS niu_updated_at, shi_5.name AS shift,
       sub_3.name AS subprocess, sub_4.name AS subprocess_area
FROM m
LEFT JOIN live dep_0 ON dep_0.taggable_id = m.entity_id AND dep_0.cat = (SELECT department FROM s)
LEFT JOIN live wor_1 ON wor_1.taggable_id = m.entity_id AND wor_1.cat = (SELECT work_area FROM s)
LEFT JOIN live cla_2 ON cla_2.taggable_id = m.entity_id AND cla_2.cat = (SELECT classification FROM s)
LEFT JOIN live sub_3 ON sub_3.taggable_id = m.entity_id AND sub_3.cat = (SELECT subprocess FROM s)
LEFT JOIN live sub_4 ON sub_4.taggable_id = m.entity_id AND sub_4.cat = (SELECT subprocess_area FROM s)
LEFT JOIN live shi_5 ON shi_5.taggable_id = m.entity_id AND shi_5.cat = (SELECT shift FROM s)
LEFT JOIN live not_6 ON not_6.taggable_id = m.entity_id AND not_6.cat = (SELECT not_in_unit FROM s)
