WITH first_moved AS (
    SELECT * FROM stored
    WHERE utc < TIMESTAMP '2025-01-26' AND utc < (SELECT max(utc) FROM stored)
),
live AS (
    SELECT * FROM merged
    WHERE tier = 2 OR weather_data_id NOT IN (SELECT weather_data_id FROM first_moved)
),
placed AS (
    SELECT *,
        if(utc < TIMESTAMP '2025-01-27' AND utc < max(utc) OVER (), 2, NULL) AS archive_run
    FROM live
    UNION ALL BY NAME
    SELECT *, 1 AS archive_run FROM first_moved ANTI JOIN live USING (weather_data_id)
)
SELECT latitude, longitude, validdate, if(archive_run IS NULL, 'live', 'archive') AS tier,
    archive_run, symbol, temperature, precipitation, humidity, pressure, dew_point, wind_speed,
    cloud_cover, temperature_unit, wind_speed_unit, load_timestamp
FROM placed
