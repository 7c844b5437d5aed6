WITH known AS (SELECT * FROM readings WHERE on_the_hour AND temperature IS NOT NULL),
hours AS (
    SELECT lat, lon, unnest(generate_series(min(micros), max(micros), 3600000000)) AS micros
    FROM known GROUP BY lat, lon
)
SELECT h.lat, h.lon, make_timestamptz(h.micros) AS validdate,
    CASE
        WHEN a.micros = b.micros THEN a.temperature
        WHEN b.utc <= a.utc + INTERVAL 6 HOUR THEN a.temperature
            + (b.temperature - a.temperature) * (h.micros - a.micros) / (b.micros - a.micros)
    END AS temperature,
    CASE
        WHEN a.micros = b.micros THEN 'observed'
        WHEN b.utc <= a.utc + INTERVAL 6 HOUR THEN 'interpolated'
        ELSE 'missing'
    END AS origin
FROM hours h
ASOF JOIN known a ON h.lat = a.lat AND h.lon = a.lon AND h.micros >= a.micros
ASOF JOIN known b ON h.lat = b.lat AND h.lon = b.lon AND h.micros <= b.micros
