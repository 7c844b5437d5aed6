WITH conversions (measure, unit, shift, factor, divisor) AS (
    VALUES ('temperature', 'C', 0, 1, 1), ('temperature', 'F', -32, 1, 1.8),
        ('temperature', 'K', -273.15, 1, 1), ('precipitation', 'mm', 0, 1, 1),
        ('humidity', 'p', 0, 1, 1), ('pressure', 'hPa', 0, 1, 1), ('pressure', 'Pa', 0, 1, 100),
        ('dew_point', 'C', 0, 1, 1), ('dew_point', 'F', -32, 1, 1.8),
        ('dew_point', 'K', -273.15, 1, 1), ('wind_speed', 'kmh', 0, 1, 1),
        ('wind_speed', 'ms', 0, 3.6, 1), ('wind_speed', 'kn', 0, 1.852, 1),
        ('cloud_cover', 'p', 0, 1, 1), ('cloud_cover', 'octas', 0, 12.5, 1)
),
cells AS (
    SELECT lat, lon, validdate, measure, shift != 0 OR factor != divisor AS foreign_unit,
        if(isfinite(value) AND value != -999, (value + shift) * factor / divisor, NULL) AS usual
    FROM delivered_cells SEMI JOIN readings USING (lat, lon, validdate, load_timestamp)
    LEFT JOIN conversions USING (measure, unit)
)
SELECT lat, lon, validdate,
    max(usual) FILTER (measure = 'temperature') AS temperature,
    max(usual) FILTER (measure = 'precipitation') AS precipitation,
    max(usual) FILTER (measure = 'humidity') AS humidity,
    max(usual) FILTER (measure = 'pressure') AS pressure,
    max(usual) FILTER (measure = 'dew_point') AS dew_point,
    max(usual) FILTER (measure = 'wind_speed') AS wind_speed,
    max(usual) FILTER (measure = 'cloud_cover') AS cloud_cover,
    (count(usual) FILTER (foreign_unit))::INT AS converted
FROM cells GROUP BY ALL
