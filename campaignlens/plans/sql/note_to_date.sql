-- Every note's text read as a date where it is one.
WITH
{{settings}}
SELECT id, note_date FROM note_dates
