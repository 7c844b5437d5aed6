WITH days AS (
    SELECT lat, lon, obs_date, avg(temperature) AS mean_temperature,
        greatest(18 - mean_temperature, 0) AS heating, greatest(mean_temperature - 18, 0) AS cooling
    FROM readings WHERE on_the_hour GROUP BY lat, lon, obs_date HAVING count(temperature) >= 18
)
SELECT *, sum(heating) OVER so_far AS heating_to_date, sum(cooling) OVER so_far AS cooling_to_date
FROM days WINDOW so_far AS (PARTITION BY lat, lon ORDER BY obs_date)
