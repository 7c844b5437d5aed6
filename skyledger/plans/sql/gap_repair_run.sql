SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, temperature_unit, wind_speed_unit, load_timestamp
FROM candidates ANTI JOIN stored USING (weather_data_id)
WHERE tier = 3 AND utc <= '2025-02-03 16:00:00' AND utc <= (SELECT max(utc) FROM stored)
