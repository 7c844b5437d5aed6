WITH RECURSIVE known AS MATERIALIZED (
    SELECT lat, lon, validdate, temperature, micros,
        row_number() OVER (PARTITION BY lat, lon ORDER BY micros) AS n
    FROM readings WHERE temperature IS NOT NULL
),
steps AS (
    SELECT *, temperature AS smoothed FROM known WHERE n = 1
    UNION ALL
    SELECT k.*, k.temperature
        + 0.5 ** ((k.micros - s.micros) / 21600000000) * (s.smoothed - k.temperature)
    FROM steps s JOIN known k ON k.lat = s.lat AND k.lon = s.lon AND k.n = s.n + 1
)
SELECT lat, lon, validdate, temperature, smoothed FROM steps
