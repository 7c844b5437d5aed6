WITH heard AS (
    SELECT DISTINCT max(number) FILTER (key = 'lat') AS lat,
        max(number) FILTER (key = 'lon') AS lon,
        landed_at
    FROM members GROUP BY record_id, landed_at HAVING lat IS NOT NULL AND lon IS NOT NULL
)
SELECT lat, lon, landed_at AS silent_from,
    lead(landed_at) OVER (PARTITION BY lat, lon ORDER BY landed_at) AS resumed_at
FROM heard
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM landed_records))
    > silent_from + INTERVAL 2 HOUR
