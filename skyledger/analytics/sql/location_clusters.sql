WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM distances WHERE distance_km <= 2),
reachable AS (
    SELECT location_id, lat, lon FROM places SEMI JOIN coordinates USING (lat, lon)
    UNION
    SELECT location_id, lat_b, lon_b FROM reachable JOIN links ON lat = lat_a AND lon = lon_a
),
members AS (
    SELECT id, lat, lon, min(location_id) AS cluster_id
    FROM location_parameters JOIN reachable ON latitude = lat AND longitude = lon GROUP BY ALL
)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_locations,
    count(DISTINCT [lat, lon]) OVER (PARTITION BY cluster_id) AS cluster_coordinates
FROM members
