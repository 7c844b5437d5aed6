WITH unlisted AS (
    SELECT lat, lon, count(DISTINCT validdate) AS stored_times
    FROM weather_raw SEMI JOIN coordinates USING (lat, lon) ANTI JOIN places USING (lat, lon)
    GROUP BY ALL
),
tied AS (
    SELECT lat_a AS lat, lon_a AS lon, location_id, city, distance_km
    FROM distances JOIN places ON places.lat = lat_b AND places.lon = lon_b
    WHERE distance_km <= 100
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY lat_a, lon_a) + 1e-6
)
SELECT * FROM unlisted LEFT JOIN tied USING (lat, lon)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY location_id) = 1
