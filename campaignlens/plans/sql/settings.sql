-- Default report parameters, resolved from the tables as the library does:
-- category ids by name, the hire-date tag (smallest id of its category),
-- the largest campaign by membership rows and the eight largest.
cat AS (
    SELECT
        min(id) FILTER (WHERE lower(trim(name)) = 'department') AS department,
        min(id) FILTER (WHERE lower(trim(name)) = 'work area') AS work_area,
        min(id) FILTER (WHERE lower(trim(name)) = 'classification') AS classification,
        min(id) FILTER (WHERE lower(trim(name)) = 'not in unit') AS not_in_unit,
        min(id) FILTER (WHERE lower(trim(name)) = 'shift') AS shift,
        min(id) FILTER (WHERE lower(trim(name)) = 'subprocess') AS subprocess,
        min(id) FILTER (WHERE lower(trim(name)) = 'subprocess area') AS subprocess_area,
        min(id) FILTER (WHERE lower(trim(name)) = 'authorization card') AS card,
        min(id) FILTER (WHERE lower(trim(name)) = 'do not contact') AS do_not_contact,
        min(id) FILTER (WHERE lower(trim(name)) = 'hire date') AS hire_category
    FROM tag_categories
),
campaign_rank AS (
    SELECT
        campaign_id,
        row_number() OVER (ORDER BY count(*) DESC, campaign_id) AS r
    FROM campaigns_entities
    WHERE campaign_id IN (SELECT id FROM campaigns)
    GROUP BY campaign_id
),
listed AS (
    SELECT campaign_id FROM campaign_rank WHERE r <= 8
),
s AS (
    SELECT
        cat.*,
        (SELECT campaign_id FROM campaign_rank WHERE r = 1) AS campaign_id,
        (SELECT min(id) FROM tags WHERE tag_category_id = cat.hire_category) AS hire_tag,
        DATE '2025-01-06' AS cutoff_date,
        DATE '2024-08-15' AS start_date,
        current_date AS as_of
    FROM cat
),
note_dates AS (
    SELECT
        id,
        owner_id,
        text,
        CASE
            WHEN regexp_full_match(trim(text), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(trim(text), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(text), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(trim(text), '%m/%d/%Y') AS DATE)
        END AS note_date
    FROM global_notes
)
