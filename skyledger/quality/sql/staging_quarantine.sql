WITH listed AS (
    SELECT *, coalesce((SELECT list(dataitem_unit) FROM data_parameters), []) AS known_units,
        [
            t_2m_unit, precip_1h_unit, relative_humidity_2m_unit, msl_pressure_unit,
            dew_point_2m_unit, wind_speed_2m_unit, total_cloud_cover_unit
        ] AS units
    FROM weather_raw LEFT JOIN weather_conditions ON id = weather_symbol_1h
)
SELECT lat, lon, validdate, load_timestamp,
    concat_ws(',',
        if(lat IS NULL OR lon IS NULL OR validdate IS NULL, 'null_key', NULL),
        if(abs(lat) > 90 OR abs(lon) > 180, 'off_globe', NULL),
        if(epoch_us(validdate) % 3600000000 != 0, 'off_hour', NULL),
        if(epoch_us(validdate) > epoch_us(load_timestamp), 'future', NULL),
        if(list_bool_or([u IS NOT NULL AND NOT list_contains(known_units, u) FOR u IN units]),
           'unknown_unit', NULL),
        if(weather_symbol_1h IS NOT NULL AND id IS NULL, 'unknown_symbol', NULL)
    ) AS reasons
FROM listed WHERE reasons != ''
