WITH accepted AS (
    SELECT record_id, landed_at, max(instant) AS validdate,
        map(list(name), list(number)) AS cells,
        map(list(name), list(split_part(key, ':', 2))) AS units
    FROM members GROUP BY record_id, landed_at
    HAVING count(*) = count(DISTINCT name)
        AND count(*) FILTER (key IN ('lat', 'lon', 'validdate')) = 3
        AND bool_and(CASE
            WHEN key IN ('lat', 'lon') THEN number IS NOT NULL
            WHEN key = 'validdate' THEN instant IS NOT NULL
            WHEN key NOT LIKE '%:%' OR key LIKE '%:%:%' THEN false
            WHEN name != 'pollen_load' AND name NOT IN (SELECT name FROM value_columns) THEN false
            WHEN is_null THEN true
            ELSE number IS NOT NULL AND (name != 'weather_symbol_1h' OR number = floor(number))
        END)
),
versions AS (
    SELECT 2 AS tier, record_id, cells['lat'] AS latitude, cells['lon'] AS longitude, validdate,
        cells['weather_symbol_1h']::BIGINT AS symbol, cells['t_2m'] AS temperature,
        cells['precip_1h'] AS precipitation, cells['relative_humidity_2m'] AS humidity,
        cells['msl_pressure'] AS pressure, cells['dew_point_2m'] AS dew_point,
        cells['wind_speed_2m'] AS wind_speed, cells['total_cloud_cover'] AS cloud_cover,
        cells['pollen_load'] AS pollen_load, units['pollen_load'] AS pollen_load_unit,
        landed_at AS load_timestamp
    FROM accepted
    UNION ALL BY NAME SELECT * FROM stored
)
SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, pollen_load, pollen_load_unit,
    md5(coalesce(pollen_load_unit, '_null_')) AS pollen_load_unit_id, load_timestamp
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, validdate
    ORDER BY tier DESC, load_timestamp DESC, record_id DESC
) = 1
