SELECT latitude, longitude, validdate, symbol, temperature, precipitation, humidity, pressure,
    dew_point, wind_speed, cloud_cover, temperature_unit, wind_speed_unit, load_timestamp
FROM candidates
WHERE tier = 1 OR (tier = 3 AND utc BETWEEN '2025-02-02 04:00:00' AND '2025-02-02 09:00:00')
QUALIFY tier = max(tier) OVER (PARTITION BY weather_data_id)
