WITH before AS (
    SELECT lat, lon, obs_date, count(*) AS readings, max(temperature) AS max_temperature,
        sum(precipitation) AS precipitation
    FROM readings GROUP BY ALL
),
after AS (
    SELECT latitude AS lat, longitude AS lon, utc::DATE AS obs_date, count(*) AS readings,
        max(temperature)
            FILTER (temperature_unit = 'C' AND temperature BETWEEN -90 AND 60) AS max_temperature,
        sum(precipitation)
            FILTER (precipitation_unit = 'mm' AND precipitation BETWEEN 0 AND 500) AS precipitation
    FROM merged WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND validdate IS NOT NULL
    GROUP BY ALL HAVING max(tier) = 2
)
SELECT lat, lon, obs_date,
    coalesce(before.readings, 0) AS old_readings, after.readings AS new_readings,
    before.max_temperature AS old_max_temperature, after.max_temperature AS new_max_temperature,
    before.precipitation AS old_precipitation, after.precipitation AS new_precipitation
FROM after LEFT JOIN before USING (lat, lon, obs_date)
