WITH marks AS (
    SELECT lat, lon, listings, count(DISTINCT validdate) AS stored_times,
        min(validdate) AS first_time, max(validdate) AS mark,
        (SELECT max(validdate) FROM weather_raw) AS global_mark
    FROM active_places LEFT JOIN weather_raw USING (lat, lon)
    GROUP BY lat, lon, listings
)
SELECT *, (epoch_us(global_mark) - epoch_us(mark)) // 3600000000 AS hours_behind FROM marks
