SELECT country, condition_description, count(*) AS readings,
    count(*) FILTER (time_of_day = 'Day') AS day_readings,
    count(*) FILTER (time_of_day = 'Night') AS night_readings,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM readings
LEFT JOIN places USING (lat, lon)
LEFT JOIN weather_conditions ON id = weather_symbol_1h
GROUP BY country, condition_description
