WITH described AS (
    SELECT lat, lon, utc, condition_description AS condition
    FROM readings JOIN weather_conditions ON id = weather_symbol_1h WHERE condition IS NOT NULL
)
SELECT a.condition AS from_condition, b.condition AS to_condition, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY a.condition) AS probability
FROM described a
JOIN described b ON a.lat = b.lat AND a.lon = b.lon AND b.utc = a.utc + INTERVAL 1 HOUR
GROUP BY a.condition, b.condition
