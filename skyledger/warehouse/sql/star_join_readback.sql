SELECT latitude, longitude, validdate, year(utc)::INT AS year, month(utc)::INT AS month,
    day(utc)::INT AS day, dayname(utc) AS day_of_week, city, country, condition_description,
    time_of_day,
    temperature, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM temperature_unit
    ) AS temperature_unit_name,
    precipitation, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM precipitation_unit
    ) AS precipitation_unit_name,
    humidity, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM humidity_unit
    ) AS humidity_unit_name,
    pressure, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM pressure_unit
    ) AS pressure_unit_name,
    dew_point, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM dew_point_unit
    ) AS dew_point_unit_name,
    wind_speed, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM wind_speed_unit
    ) AS wind_speed_unit_name,
    cloud_cover, (
        SELECT min(unit_name) FROM data_parameters
        WHERE dataitem_unit IS NOT DISTINCT FROM cloud_cover_unit
    ) AS cloud_cover_unit_name
FROM stored
LEFT JOIN places ON latitude IS NOT DISTINCT FROM lat AND longitude IS NOT DISTINCT FROM lon
LEFT JOIN weather_conditions ON id = symbol
