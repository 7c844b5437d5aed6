WITH means AS (
    SELECT lat, lon, obs_date, avg(temperature) AS mean
    FROM readings WHERE on_globe AND temperature IS NOT NULL GROUP BY ALL
),
-- Whole circles of latitude are tried, so nothing depends on a longitude bound.
nodes AS (
    SELECT lat, lon, node_lat, unnest(range(-720, 720)) / 4 AS node_lon
    FROM (SELECT *, unnest(range(-359, 360)) / 4 AS node_lat FROM coordinates)
    WHERE abs(node_lat - lat) < 0.3
),
reached AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(node_lat - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(node_lat)) * sin(radians(node_lon - lon) / 2) ** 2
    ))) AS km
    FROM nodes WHERE km <= 30
)
SELECT node_lat, node_lon, obs_date, count(*) AS sources,
    sum(mean / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature
FROM means JOIN reached USING (lat, lon) GROUP BY ALL
