WITH known AS (SELECT *, hour(utc) AS hour FROM readings WHERE temperature IS NOT NULL),
baselines AS (
    SELECT lat, lon, hour, avg(temperature) AS baseline_mean,
        stddev_samp(temperature) AS baseline_stddev
    FROM known GROUP BY ALL HAVING count(*) >= 14 AND count(DISTINCT temperature) > 1
)
SELECT lat, lon, validdate, temperature, baseline_mean, baseline_stddev,
    (temperature - baseline_mean) / baseline_stddev AS z_score
FROM known JOIN baselines USING (lat, lon, hour) WHERE abs(z_score) > 3
