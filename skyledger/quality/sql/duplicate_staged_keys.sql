SELECT source_table, load_timestamp, lat, lon, validdate, count(*) AS copies
FROM (
    SELECT 'weather_raw' AS source_table, * FROM weather_raw
    UNION ALL SELECT 'weather_pending', * FROM weather_pending
)
GROUP BY ALL HAVING copies > 1
