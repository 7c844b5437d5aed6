WITH edits AS (
    SELECT * FROM location_edits
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
edited AS (
    SELECT location_id AS id, city, country, latitude, longitude, active
    FROM edits WHERE NOT removed
    UNION ALL BY NAME
    SELECT * FROM location_parameters WHERE id NOT IN (SELECT location_id FROM edits)
)
SELECT coalesce(was.id, edited.id) AS id,
    CASE
        WHEN was.id IS NULL THEN 'added'
        WHEN edited.id IS NULL THEN 'removed'
        WHEN was IS DISTINCT FROM edited THEN 'changed'
        ELSE 'same'
    END AS status,
    edited.* EXCLUDE id,
    (
        SELECT count(DISTINCT validdate)
        FROM weather_raw ANTI JOIN edited kept ON lat = kept.latitude AND lon = kept.longitude
        WHERE lat = was.latitude AND lon = was.longitude
    ) AS orphaned_facts
FROM location_parameters was FULL JOIN edited ON was.id = edited.id
