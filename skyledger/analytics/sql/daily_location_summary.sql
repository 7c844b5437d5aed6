WITH symbols AS (
    SELECT lat, lon, obs_date, weather_symbol_1h AS prevailing_symbol
    FROM readings WHERE weather_symbol_1h IS NOT NULL
    GROUP BY lat, lon, obs_date, weather_symbol_1h
    QUALIFY row_number() OVER (
        PARTITION BY lat, lon, obs_date ORDER BY count(*) DESC, weather_symbol_1h
    ) = 1
)
SELECT lat, lon, obs_date, count(*) AS readings, min(temperature) AS min_temperature,
    max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
    sum(precipitation) AS total_precipitation, max(wind_speed) AS max_wind_speed, prevailing_symbol
FROM readings LEFT JOIN symbols USING (lat, lon, obs_date) GROUP BY ALL
