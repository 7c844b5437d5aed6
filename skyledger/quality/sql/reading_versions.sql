WITH compared AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER loads AS opens
    FROM deliveries WHERE lat IS NOT NULL AND lon IS NOT NULL AND validdate IS NOT NULL
    WINDOW loads AS (PARTITION BY lat, lon, validdate ORDER BY load_timestamp)
),
numbered AS (
    SELECT * EXCLUDE (copies, content, opens), (sum(opens::INT) OVER loads)::INT AS version_no
    FROM compared WINDOW loads AS (PARTITION BY lat, lon, validdate ORDER BY load_timestamp)
),
versions AS (
    SELECT * EXCLUDE load_timestamp, min(load_timestamp) AS known_from, count(*) AS loads
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE loads,
    lead(known_from) OVER (PARTITION BY lat, lon, validdate ORDER BY version_no) AS known_until,
    loads
FROM versions
