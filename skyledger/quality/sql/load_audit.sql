WITH marks AS (
    SELECT load_timestamp, max(max(validdate)) OVER (
        ORDER BY load_timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM weather_raw GROUP BY load_timestamp
),
compared AS (
    SELECT *, row_number() OVER loads = 1 AS is_new,
        content IS DISTINCT FROM lag(content) OVER loads AS differs
    FROM deliveries WINDOW loads AS (PARTITION BY lat, lon, validdate ORDER BY load_timestamp)
)
SELECT load_timestamp, sum(copies)::BIGINT AS staged_rows, count(*) AS key_count,
    min(validdate) AS first_time, max(validdate) AS last_time,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (NOT is_new AND differs) AS changed,
    count(*) FILTER (NOT is_new AND NOT differs) AS unchanged,
    count(*) FILTER (is_new AND validdate <= mark) AS late
FROM compared JOIN marks USING (load_timestamp) GROUP BY load_timestamp
