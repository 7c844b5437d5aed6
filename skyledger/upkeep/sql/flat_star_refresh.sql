WITH edits AS (
    SELECT * FROM location_edits
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
listed AS (
    SELECT edition, latitude AS lat, longitude AS lon,
        first(city ORDER BY id) AS city, first(country ORDER BY id) AS country
    FROM (
        SELECT 1 AS edition, * FROM location_parameters
        UNION ALL BY NAME
        SELECT 2 AS edition, * FROM location_parameters
        WHERE id NOT IN (SELECT location_id FROM edits)
        UNION ALL BY NAME
        SELECT 2 AS edition, location_id AS id, * FROM edits WHERE NOT removed
    )
    GROUP BY ALL
),
unit_names AS (
    SELECT map(list(unit), list(name)) AS names
    FROM (
        SELECT coalesce(dataitem_unit, '_null_') AS unit, min(unit_name) AS name
        FROM data_parameters GROUP BY ALL
    )
),
editions AS (
    SELECT facts.edition, weather_data_id, latitude, longitude, validdate, year(utc)::INT AS year,
        month(utc)::INT AS month, day(utc)::INT AS day, dayname(utc) AS day_of_week, city, country,
        condition_description, time_of_day,
        temperature, names[coalesce(temperature_unit, '_null_')] AS temperature_unit_name,
        precipitation, names[coalesce(precipitation_unit, '_null_')] AS precipitation_unit_name,
        humidity, names[coalesce(humidity_unit, '_null_')] AS humidity_unit_name,
        pressure, names[coalesce(pressure_unit, '_null_')] AS pressure_unit_name,
        dew_point, names[coalesce(dew_point_unit, '_null_')] AS dew_point_unit_name,
        wind_speed, names[coalesce(wind_speed_unit, '_null_')] AS wind_speed_unit_name,
        cloud_cover, names[coalesce(cloud_cover_unit, '_null_')] AS cloud_cover_unit_name,
        load_timestamp
    FROM (SELECT 1 AS edition, * FROM stored UNION ALL SELECT 2, * FROM merged) facts
    CROSS JOIN unit_names
    LEFT JOIN listed ON facts.edition = listed.edition
        AND latitude IS NOT DISTINCT FROM lat AND longitude IS NOT DISTINCT FROM lon
    LEFT JOIN weather_conditions ON id = symbol
),
was AS (SELECT * EXCLUDE edition FROM editions WHERE edition = 1),
fresh AS (SELECT * EXCLUDE edition FROM editions WHERE edition = 2)
SELECT fresh.* EXCLUDE weather_data_id,
    CASE
        WHEN was.weather_data_id IS NULL THEN 'inserted'
        WHEN was IS DISTINCT FROM fresh THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM fresh LEFT JOIN was ON was.weather_data_id = fresh.weather_data_id
