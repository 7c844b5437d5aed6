SELECT latitude, longitude, validdate, weather_data_id, date_id, location_id,
    md5(coalesce(symbol::VARCHAR, '_null_')) AS weather_condition_id,
    temperature, md5(coalesce(temperature_unit, '_null_')) AS temperature_unit_id,
    precipitation, md5(coalesce(precipitation_unit, '_null_')) AS precipitation_unit_id,
    humidity, md5(coalesce(humidity_unit, '_null_')) AS humidity_unit_id,
    pressure, md5(coalesce(pressure_unit, '_null_')) AS pressure_unit_id,
    dew_point, md5(coalesce(dew_point_unit, '_null_')) AS dew_point_unit_id,
    wind_speed, md5(coalesce(wind_speed_unit, '_null_')) AS wind_speed_unit_id,
    cloud_cover, md5(coalesce(cloud_cover_unit, '_null_')) AS cloud_cover_unit_id,
    load_timestamp
FROM stored
