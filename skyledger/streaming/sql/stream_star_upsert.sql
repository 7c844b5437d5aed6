SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, temperature_unit, wind_speed_unit, load_timestamp,
    dayname(utc) AS day_of_week
FROM stored
