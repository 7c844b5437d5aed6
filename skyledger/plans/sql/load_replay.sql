WITH deltas AS (
    SELECT *, date_trunc('week', load_timestamp)::DATE AS week_start FROM deliveries
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY week_start, lat, lon, validdate)
),
compared AS (
    SELECT week_start, row_number() OVER weeks = 1 AS is_new,
        content IS DISTINCT FROM lag(content) OVER weeks AS differs
    FROM deltas WINDOW weeks AS (PARTITION BY lat, lon, validdate ORDER BY week_start)
),
applied AS (
    SELECT week_start, 1 AS attempt, count(*) FILTER (is_new) AS inserted,
        count(*) FILTER (NOT is_new) AS updated,
        count(*) FILTER (differs AND NOT is_new) AS changed,
        (sum(inserted) OVER (ORDER BY week_start))::BIGINT AS history_rows
    FROM compared GROUP BY week_start
)
SELECT * FROM applied
UNION ALL SELECT week_start, 2, 0, inserted + updated, 0, history_rows FROM applied
