WITH next_hour AS (
    SELECT coalesce(max(utc) + INTERVAL 1 HOUR, '2025-02-02 16:00:00') AS start FROM merged
),
loaded AS (
    SELECT * FROM candidates
    WHERE tier = 3 AND utc <= '2025-02-03 16:00:00'
        AND utc >= (SELECT start FROM next_hour WHERE start < '2025-02-03 16:00:00')
)
SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, temperature_unit, wind_speed_unit, load_timestamp
FROM (SELECT * FROM merged UNION ALL SELECT * FROM loaded)
