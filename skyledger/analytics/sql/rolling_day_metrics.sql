SELECT now.lat, now.lon, now.validdate, count(past.temperature) AS temperatures,
    avg(past.temperature) AS mean_temperature, max(past.temperature) AS max_temperature,
    sum(past.precipitation) AS total_precipitation,
    max(now.pressure - past.pressure)
        FILTER (past.utc = now.utc - INTERVAL 3 HOUR) AS pressure_change
FROM readings now
JOIN readings past ON now.lat = past.lat AND now.lon = past.lon
    AND past.utc > now.utc - INTERVAL 24 HOUR AND past.utc <= now.utc
GROUP BY ALL
