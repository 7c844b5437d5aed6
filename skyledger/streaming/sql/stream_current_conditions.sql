SELECT lat, lon, validdate, city, t_2m AS temperature, t_2m_unit AS temperature_unit,
    condition_description, load_timestamp
FROM keyed
LEFT JOIN places USING (lat, lon)
LEFT JOIN weather_conditions ON id = weather_symbol_1h
WHERE epoch_us(validdate) <= epoch_us(load_timestamp)
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY validdate DESC, load_timestamp DESC) = 1
