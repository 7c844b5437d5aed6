SELECT country, time_bucket(INTERVAL 6 HOUR, utc) AT TIME ZONE 'UTC' AS window_start,
    count(*) AS temperatures, avg(temperature) AS mean_temperature,
    max(temperature) AS max_temperature
FROM readings LEFT JOIN places USING (lat, lon) WHERE temperature IS NOT NULL GROUP BY ALL
