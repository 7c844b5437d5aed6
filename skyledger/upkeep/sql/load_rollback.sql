WITH remaining AS (
    SELECT * FROM weather_raw
    WHERE load_timestamp::DATE NOT IN (DATE '2025-01-16', DATE '2025-02-02')
    QUALIFY row_number() OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC) = 1
)
SELECT latitude, longitude, was.validdate,
    CASE
        WHEN remaining.load_timestamp IS NULL THEN 'removed'
        WHEN remaining.load_timestamp = was.load_timestamp THEN 'kept'
        ELSE 'restored'
    END AS outcome,
    weather_symbol_1h AS symbol, t_2m AS temperature, precip_1h AS precipitation,
    relative_humidity_2m AS humidity, msl_pressure AS pressure, dew_point_2m AS dew_point,
    wind_speed_2m AS wind_speed, total_cloud_cover AS cloud_cover, t_2m_unit AS temperature_unit,
    wind_speed_2m_unit AS wind_speed_unit, remaining.load_timestamp,
    EXISTS (
        SELECT 1 FROM remaining other WHERE other.validdate IS NOT DISTINCT FROM was.validdate
    ) AS date_kept
FROM stored was
LEFT JOIN remaining ON latitude IS NOT DISTINCT FROM lat AND longitude IS NOT DISTINCT FROM lon
    AND was.validdate IS NOT DISTINCT FROM remaining.validdate
