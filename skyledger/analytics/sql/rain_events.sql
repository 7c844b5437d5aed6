WITH wet AS (
    SELECT *, coalesce(utc > lag(utc) OVER series + INTERVAL 3 HOUR, true) AS opens
    FROM readings WHERE precipitation > 0 WINDOW series AS (PARTITION BY lat, lon ORDER BY utc)
)
SELECT lat, lon, min(validdate) AS event_start, max(validdate) AS event_end,
    count(*) AS wet_readings, sum(precipitation) AS total_precipitation,
    max(precipitation) AS peak_precipitation,
    first(validdate ORDER BY precipitation DESC, validdate) AS peak_time
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY lat, lon ORDER BY utc) AS event FROM wet)
GROUP BY lat, lon, event
