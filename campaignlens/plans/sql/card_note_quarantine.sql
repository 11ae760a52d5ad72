-- Notes on live card or hire-date tags whose text is not a readable date.
WITH
{{settings}}
SELECT n.id AS note_id, l.id AS logbook_id, l.taggable_id, l.campaign_id, l.tag_id, n.text
FROM note_dates n
JOIN taggable_logbook l ON l.id = n.owner_id
WHERE l.deleted_at IS NULL AND n.text IS NOT NULL AND n.note_date IS NULL
  AND (l.tag_id IN (SELECT id FROM tags WHERE tag_category_id = (SELECT card FROM s))
       OR l.tag_id = (SELECT hire_tag FROM s))
