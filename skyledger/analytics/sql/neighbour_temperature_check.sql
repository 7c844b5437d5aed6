WITH probes AS MATERIALIZED (
    SELECT lat, lon, validdate, temperature, lat_b, lon_b
    FROM readings JOIN distances ON lat = lat_a AND lon = lon_a
    WHERE distance_km <= 25 AND (lat_a != lat_b OR lon_a != lon_b) AND temperature IS NOT NULL
)
SELECT a.lat, a.lon, a.validdate, a.temperature, count(*) AS neighbours,
    median(b.temperature) AS neighbour_median, a.temperature - neighbour_median AS deviation
FROM probes a
JOIN readings b ON b.lat = lat_b AND b.lon = lon_b AND b.validdate = a.validdate
WHERE b.temperature IS NOT NULL
GROUP BY a.lat, a.lon, a.validdate, a.temperature
HAVING neighbours >= 3 AND round(abs(deviation), 2) > 8
