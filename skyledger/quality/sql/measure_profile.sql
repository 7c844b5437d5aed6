WITH cells AS (
    SELECT measure, unit, value, if(isfinite(value) AND value != -999, value, NULL) AS usable
    FROM delivered_cells SEMI JOIN readings USING (lat, lon, validdate, load_timestamp)
),
ranked AS (
    SELECT *, 100 * count(usable) OVER (PARTITION BY measure, unit ORDER BY usable) AS reached,
        count(usable) OVER (PARTITION BY measure, unit) AS total
    FROM cells
)
SELECT measure, unit, count(*) AS readings, count(*) - count(value) AS null_values,
    count(value) - count(usable) AS unusable, count(DISTINCT usable) AS distinct_values,
    min(usable) AS min_value, max(usable) AS max_value, avg(usable) AS mean,
    stddev_samp(usable) AS stddev,
    min(usable) FILTER (reached >= total) AS p01,
    min(usable) FILTER (reached >= 50 * total) AS p50,
    min(usable) FILTER (reached >= 99 * total) AS p99
FROM ranked GROUP BY measure, unit
