WITH split AS MATERIALIZED (
    SELECT *, string_split(line, ',') AS texts
    FROM file_lines JOIN headers USING (file_id)
    WHERE status = 'ok' AND line_no > 1 AND len(texts) = width
),
accepted AS MATERIALIZED (
    SELECT file_id, line_no, landed_at, map(names, texts) AS cells, map(names, units) AS units
    FROM split
    WHERE list_bool_and([
        regexp_full_match(texts[i], CASE
            WHEN names[i] IN ('lat', 'lon') THEN '-?\d+(\.\d+)?'
            WHEN names[i] = 'validdate'
                THEN '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]\d\d:[0-5]\d)'
            WHEN names[i] = 'weather_symbol_1h' THEN '(-?\d+(\.0+)?)?'
            ELSE '(-?\d+(\.\d+)?)?'
        END) FOR i IN generate_series(1, width)
    ])
)
SELECT file_id, line_no::INT AS line_no, cells['lat']::DOUBLE AS lat, cells['lon']::DOUBLE AS lon,
    try_cast(cells['validdate'] AS TIMESTAMPTZ) AS validdate,
    try_cast(cells['t_2m'] AS DOUBLE) AS t_2m,
    try_cast(cells['precip_1h'] AS DOUBLE) AS precip_1h,
    try_cast(cells['relative_humidity_2m'] AS DOUBLE) AS relative_humidity_2m,
    try_cast(cells['msl_pressure'] AS DOUBLE) AS msl_pressure,
    try_cast(cells['dew_point_2m'] AS DOUBLE) AS dew_point_2m,
    try_cast(cells['wind_speed_2m'] AS DOUBLE) AS wind_speed_2m,
    try_cast(cells['total_cloud_cover'] AS DOUBLE) AS total_cloud_cover,
    try_cast(cells['weather_symbol_1h'] AS BIGINT) AS weather_symbol_1h,
    units['t_2m'] AS t_2m_unit,
    units['precip_1h'] AS precip_1h_unit,
    units['relative_humidity_2m'] AS relative_humidity_2m_unit,
    units['msl_pressure'] AS msl_pressure_unit,
    units['dew_point_2m'] AS dew_point_2m_unit,
    units['wind_speed_2m'] AS wind_speed_2m_unit,
    units['total_cloud_cover'] AS total_cloud_cover_unit,
    landed_at AS load_timestamp
FROM accepted
WHERE validdate IS NOT NULL
