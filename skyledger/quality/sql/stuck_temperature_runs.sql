WITH compared AS (
    SELECT *, (micros - lag(micros) OVER series = 3600000000
        AND temperature = lag(temperature) OVER series) IS NOT TRUE AS opens
    FROM readings WHERE on_the_hour AND temperature IS NOT NULL
    WINDOW series AS (PARTITION BY lat, lon ORDER BY micros)
)
SELECT lat, lon, min(validdate) AS run_start, max(validdate) AS run_end, count(*) AS hours,
    min(temperature) AS temperature
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY lat, lon ORDER BY micros) AS run FROM compared)
GROUP BY lat, lon, run HAVING count(*) >= 6
