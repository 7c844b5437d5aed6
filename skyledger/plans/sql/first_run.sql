WITH setting AS (
    SELECT first(parameter_value ORDER BY id DESC) AS text
    FROM configuration_parameters
    WHERE active = 'Yes' AND parameter_name = 'default_time_interval_hours'
),
usable AS (
    SELECT try_cast(text AS INT) AS hours FROM setting
    WHERE regexp_full_match(text, '\d+') AND hours > 0
)
SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, temperature_unit, wind_speed_unit, load_timestamp
FROM candidates
WHERE tier = 3 AND utc <= '2025-02-03 16:00:00'
    AND utc >= TIMESTAMP '2025-02-03 16:00:00' - to_hours((SELECT hours FROM usable))
