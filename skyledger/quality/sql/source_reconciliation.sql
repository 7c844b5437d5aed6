WITH codes (measure, parameter_code) AS (
    VALUES ('temperature', 't_2m:C'), ('precipitation', 'precip_1h:mm'),
        ('humidity', 'relative_humidity_2m:p'), ('pressure', 'msl_pressure:hPa'),
        ('dew_point', 'dew_point_2m:C'), ('wind_speed', 'wind_speed_2m:kmh'),
        ('cloud_cover', 'total_cloud_cover:p')
),
ours AS (
    SELECT *, true AS is_stored FROM delivered_cells JOIN codes USING (measure)
    SEMI JOIN readings USING (lat, lon, validdate, load_timestamp)
),
theirs AS (
    SELECT DISTINCT *, true AS is_served FROM provider_values SEMI JOIN codes USING (parameter_code)
)
SELECT lat, lon, validdate, parameter_code,
    CASE
        WHEN is_stored IS NULL THEN 'not_stored'
        WHEN is_served IS NULL THEN 'not_served'
        WHEN unit IS DISTINCT FROM split_part(parameter_code, ':', 2) THEN 'other_unit'
        WHEN value IS DISTINCT FROM reading THEN 'differs'
    END AS status,
    value AS stored_value, reading AS source_value
FROM ours FULL JOIN theirs USING (lat, lon, validdate, parameter_code)
WHERE status IS NOT NULL
    AND validdate >= (SELECT min(validdate) FROM provider_values)
    AND validdate <= (SELECT max(validdate) FROM readings)
