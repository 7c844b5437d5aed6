SELECT
    CASE grouping(country, year, month, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' WHEN 7 THEN 'country' ELSE 'all'
    END AS grain,
    country, year, month, day, count(*) AS readings, count(DISTINCT [lat, lon]) AS coordinates,
    avg(temperature) AS mean_temperature, avg((precipitation > 0)::INT) AS wet_share
FROM (
    SELECT *, year(utc)::INT AS year, month(utc)::INT AS month, day(utc)::INT AS day
    FROM readings LEFT JOIN places USING (lat, lon)
)
GROUP BY ROLLUP (country, year, month, day) HAVING count(*) > 0
