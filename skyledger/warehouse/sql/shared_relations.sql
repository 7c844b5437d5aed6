-- Relations that the other statements build on; `catalog.sql_for` puts them in front of each.
value_columns AS (
    SELECT unnest([
        't_2m', 'precip_1h', 'relative_humidity_2m', 'msl_pressure', 'dew_point_2m',
        'wind_speed_2m', 'total_cloud_cover', 'weather_symbol_1h'
    ]) AS name
),
keyed AS (
    SELECT * FROM weather_raw WHERE lat IS NOT NULL AND lon IS NOT NULL AND validdate IS NOT NULL
),

-- Each key once per load, with all its values and units as `content`.
deliveries AS (
    SELECT *, count(*) AS copies,
        row(t_2m, precip_1h, relative_humidity_2m, msl_pressure, dew_point_2m, wind_speed_2m,
            total_cloud_cover, weather_symbol_1h, t_2m_unit, precip_1h_unit,
            relative_humidity_2m_unit, msl_pressure_unit, dew_point_2m_unit, wind_speed_2m_unit,
            total_cloud_cover_unit) AS content
    FROM weather_raw GROUP BY ALL
),

-- One row per key, load and measure.
delivered_cells AS (
    SELECT lat, lon, validdate, load_timestamp, unnest([
        {measure: 'temperature', value: t_2m, unit: t_2m_unit},
        {measure: 'precipitation', value: precip_1h, unit: precip_1h_unit},
        {measure: 'humidity', value: relative_humidity_2m, unit: relative_humidity_2m_unit},
        {measure: 'pressure', value: msl_pressure, unit: msl_pressure_unit},
        {measure: 'dew_point', value: dew_point_2m, unit: dew_point_2m_unit},
        {measure: 'wind_speed', value: wind_speed_2m, unit: wind_speed_2m_unit},
        {measure: 'cloud_cover', value: total_cloud_cover, unit: total_cloud_cover_unit}
    ], recursive := true)
    FROM (SELECT DISTINCT * FROM keyed)
),

-- One row per listed coordinate, described by its smallest id.
places AS (
    SELECT latitude AS lat, longitude AS lon, min(id) AS location_id,
        first(city ORDER BY id) AS city, first(country ORDER BY id) AS country
    FROM location_parameters GROUP BY ALL
),
active_places AS (
    SELECT latitude AS lat, longitude AS lon, count(*) AS listings,
        first(country ORDER BY id) AS country
    FROM location_parameters
    WHERE active = 'Yes' AND latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
),

-- What the source serves for the active locations and parameters, as staging rows.
winning_parameters AS (
    SELECT id, concat_ws('_', dataitem_name, dataitem_frequency) AS name, dataitem_unit AS unit
    FROM data_parameters
    WHERE active = 'Yes' AND name IN (SELECT name FROM value_columns)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY id DESC) = 1
),
served AS (
    SELECT lat, lon, validdate,
        max(reading) FILTER (name = 't_2m') AS t_2m,
        max(reading) FILTER (name = 'precip_1h') AS precip_1h,
        max(reading) FILTER (name = 'relative_humidity_2m') AS relative_humidity_2m,
        max(reading) FILTER (name = 'msl_pressure') AS msl_pressure,
        max(reading) FILTER (name = 'dew_point_2m') AS dew_point_2m,
        max(reading) FILTER (name = 'wind_speed_2m') AS wind_speed_2m,
        max(reading) FILTER (name = 'total_cloud_cover') AS total_cloud_cover,
        max(try_cast(reading AS BIGINT))
            FILTER (name = 'weather_symbol_1h' AND reading = floor(reading)) AS weather_symbol_1h,
        units['t_2m'] AS t_2m_unit,
        units['precip_1h'] AS precip_1h_unit,
        units['relative_humidity_2m'] AS relative_humidity_2m_unit,
        units['msl_pressure'] AS msl_pressure_unit,
        units['dew_point_2m'] AS dew_point_2m_unit,
        units['wind_speed_2m'] AS wind_speed_2m_unit,
        units['total_cloud_cover'] AS total_cloud_cover_unit,
        TIMESTAMP '2025-02-03 16:37:00' AS load_timestamp
    FROM (
        SELECT *, (SELECT map(list(name), list(unit)) FROM winning_parameters) AS units
        FROM provider_values JOIN winning_parameters ON parameter_code = name || ':' || unit
    )
    SEMI JOIN active_places USING (lat, lon)
    GROUP BY lat, lon, validdate, units
),

-- How surrogate keys spell each latitude and longitude.
spellings AS (
    SELECT degrees, try_cast(floor(degrees * 1e9 + 0.5) AS BIGINT) AS nanodegrees,
        if(nanodegrees / 1e9 = degrees, nanodegrees::VARCHAR, degrees::VARCHAR) AS text
    FROM (
        SELECT unnest([lat, lon]) AS degrees FROM weather_raw
        UNION SELECT unnest([lat, lon]) FROM weather_pending
        UNION SELECT unnest([lat, lon]) FROM places
    )
),

-- The latest row per key of each origin, under business names. A higher tier replaces a lower.
candidates AS (
    SELECT tier,
        md5(concat_ws('|', lat_text, lon_text, time_text)) AS weather_data_id,
        md5(time_text) AS date_id,
        md5(concat_ws('|', lat_text, lon_text)) AS location_id,
        lat AS latitude, lon AS longitude, validdate, weather_symbol_1h AS symbol,
        t_2m AS temperature, t_2m_unit AS temperature_unit,
        precip_1h AS precipitation, precip_1h_unit AS precipitation_unit,
        relative_humidity_2m AS humidity, relative_humidity_2m_unit AS humidity_unit,
        msl_pressure AS pressure, msl_pressure_unit AS pressure_unit,
        dew_point_2m AS dew_point, dew_point_2m_unit AS dew_point_unit,
        wind_speed_2m AS wind_speed, wind_speed_2m_unit AS wind_speed_unit,
        total_cloud_cover AS cloud_cover, total_cloud_cover_unit AS cloud_cover_unit,
        load_timestamp, make_timestamp(epoch_us(validdate)) AS utc
    FROM (
        SELECT *,
            coalesce((SELECT text FROM spellings WHERE degrees = lat), '_null_') AS lat_text,
            coalesce((SELECT text FROM spellings WHERE degrees = lon), '_null_') AS lon_text,
            coalesce(epoch_us(validdate)::VARCHAR, '_null_') AS time_text
        FROM (
            SELECT 1 AS tier, * FROM weather_raw
            UNION ALL BY NAME SELECT 2 AS tier, * FROM weather_pending
            UNION ALL BY NAME SELECT 3 AS tier, * FROM served
        )
    )
    QUALIFY row_number() OVER (PARTITION BY tier, weather_data_id ORDER BY load_timestamp DESC) = 1
),
stored AS (SELECT * FROM candidates WHERE tier = 1),
merged AS (
    SELECT * FROM candidates WHERE tier <= 2
    QUALIFY tier = max(tier) OVER (PARTITION BY weather_data_id)
),

-- The latest version of each fully keyed observation, with its valid values.
readings AS (
    SELECT *, epoch_us(validdate) AS micros, make_timestamp(micros) AS utc, utc::DATE AS obs_date,
        micros % 3600000000 = 0 AS on_the_hour,
        lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS on_globe,
        if(t_2m_unit = 'C' AND t_2m BETWEEN -90 AND 60, t_2m, NULL) AS temperature,
        if(precip_1h_unit = 'mm' AND precip_1h BETWEEN 0 AND 500, precip_1h, NULL) AS precipitation,
        if(relative_humidity_2m_unit = 'p' AND relative_humidity_2m BETWEEN 0 AND 100,
           relative_humidity_2m, NULL) AS humidity,
        if(msl_pressure_unit = 'hPa' AND msl_pressure BETWEEN 850 AND 1100,
           msl_pressure, NULL) AS pressure,
        if(dew_point_2m_unit = 'C' AND dew_point_2m BETWEEN -90 AND 60,
           dew_point_2m, NULL) AS dew_point,
        if(wind_speed_2m_unit = 'kmh' AND wind_speed_2m BETWEEN 0 AND 400,
           wind_speed_2m, NULL) AS wind_speed
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC) = 1
),

-- Every two coordinates on the globe, observed or listed, by brute force.
coordinates AS (
    SELECT * FROM (SELECT lat, lon FROM weather_raw UNION SELECT lat, lon FROM places)
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
distances AS (
    SELECT a.lat AS lat_a, a.lon AS lon_a, b.lat AS lat_b, b.lon AS lon_b,
        2 * 6371 * asin(least(1, sqrt(
            sin(radians(b.lat - a.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
        ))) AS distance_km
    FROM coordinates a JOIN coordinates b ON abs(a.lat - b.lat) < 1
),

-- Landed files, taken apart into lines and header cells.
file_lines AS (
    SELECT file_id, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM landed_files)
),
headings AS (
    SELECT *, CASE
        WHEN heading LIKE '%:%:%' THEN 1
        WHEN NOT if(heading LIKE '%:%', name IN (SELECT name FROM value_columns),
                    name IN ('lat', 'lon', 'validdate')) THEN 2
        WHEN position > min(position) OVER (PARTITION BY file_id, name) THEN 3
    END AS fault
    FROM (
        SELECT *, lower(split_part(heading, ':', 1)) AS name
        FROM (
            SELECT file_id, unnest(string_split(line, ',')) AS heading,
                generate_subscripts(string_split(line, ','), 1) AS position
            FROM file_lines WHERE line_no = 1
        )
    )
),
headers AS (
    SELECT file_id, count(*) AS width, list(name ORDER BY position) AS names,
        list(split_part(heading, ':', 2) ORDER BY position) AS units,
        coalesce(
            ['extra_colon', 'unknown_column', 'repeated_column'][min(fault)],
            if(count(*) FILTER (name IN ('lat', 'lon', 'validdate')) = 3, 'ok', 'missing_key')
        ) AS status,
        first(heading ORDER BY fault, position) FILTER (fault IS NOT NULL) AS culprit
    FROM headings GROUP BY file_id
),

-- Landed messages, taken apart into the members of their JSON objects.
members AS (
    SELECT record_id, landed_at, key, split_part(key, ':', 1) AS name, type = 'NULL' AS is_null,
        if(type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(value AS DOUBLE), NULL) AS number,
        if(type = 'VARCHAR' AND regexp_full_match(
               value ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(Z|[+-]\d\d:[0-5]\d)'
           ), try_cast(value ->> '$' AS TIMESTAMPTZ), NULL) AS instant
    FROM (SELECT DISTINCT * FROM landed_records),
        json_each(if(json_valid(payload) AND json_type(try_cast(payload AS JSON)) = 'OBJECT',
                     payload, '{}'))
),
accepted_messages AS (
    SELECT record_id, cells['lat'] AS lat, cells['lon'] AS lon, validdate,
        cells['t_2m'] AS t_2m,
        cells['precip_1h'] AS precip_1h,
        cells['relative_humidity_2m'] AS relative_humidity_2m,
        cells['msl_pressure'] AS msl_pressure,
        cells['dew_point_2m'] AS dew_point_2m,
        cells['wind_speed_2m'] AS wind_speed_2m,
        cells['total_cloud_cover'] AS total_cloud_cover,
        cells['weather_symbol_1h']::BIGINT AS weather_symbol_1h,
        units['t_2m'] AS t_2m_unit,
        units['precip_1h'] AS precip_1h_unit,
        units['relative_humidity_2m'] AS relative_humidity_2m_unit,
        units['msl_pressure'] AS msl_pressure_unit,
        units['dew_point_2m'] AS dew_point_2m_unit,
        units['wind_speed_2m'] AS wind_speed_2m_unit,
        units['total_cloud_cover'] AS total_cloud_cover_unit,
        landed_at AS load_timestamp
    FROM (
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
                WHEN name NOT IN (SELECT name FROM value_columns) THEN false
                WHEN is_null THEN true
                ELSE number IS NOT NULL AND (name != 'weather_symbol_1h' OR number = floor(number))
            END)
    )
)
