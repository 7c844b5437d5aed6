WITH probes AS MATERIALIZED (
    SELECT distances.*, validdate, temperature
    FROM readings JOIN distances ON lat = lat_a AND lon = lon_a
    WHERE distance_km <= 25 AND [lat_a, lon_a] < [lat_b, lon_b] AND temperature IS NOT NULL
)
SELECT lat_a, lon_a, lat_b, lon_b, distance_km, count(*) AS shared_times,
    if(min(a.temperature) < max(a.temperature) AND min(b.temperature) < max(b.temperature),
       corr(a.temperature, b.temperature), NULL) AS correlation,
    avg(abs(a.temperature - b.temperature)) AS mean_abs_difference
FROM probes a
JOIN readings b ON b.lat = lat_b AND b.lon = lon_b AND b.validdate = a.validdate
WHERE b.temperature IS NOT NULL
GROUP BY ALL HAVING shared_times >= 48
