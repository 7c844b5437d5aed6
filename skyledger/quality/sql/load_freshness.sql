SELECT make_timestamp(epoch_us(validdate))::DATE AS obs_date, count(*) AS observations,
    count(*) FILTER (wait > 12) AS overdue, avg(wait) AS mean_wait_hours,
    max(wait) AS max_wait_hours, max(last_load) AS settled_at
FROM (
    SELECT validdate, (epoch_us(min(load_timestamp)) - epoch_us(validdate)) / 3600000000 AS wait,
        max(load_timestamp) AS last_load
    FROM (
        SELECT lat, lon, validdate, load_timestamp,
            (t_2m, precip_1h, relative_humidity_2m, msl_pressure, dew_point_2m, wind_speed_2m,
             total_cloud_cover, weather_symbol_1h, t_2m_unit, precip_1h_unit,
             relative_humidity_2m_unit, msl_pressure_unit, dew_point_2m_unit, wind_speed_2m_unit,
             total_cloud_cover_unit) AS content
        FROM keyed
        QUALIFY content IS DISTINCT FROM
            lag(content) OVER (PARTITION BY lat, lon, validdate ORDER BY load_timestamp)
    )
    GROUP BY lat, lon, validdate
)
GROUP BY obs_date
