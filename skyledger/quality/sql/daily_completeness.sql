WITH hourly AS (
    SELECT lat, lon, obs_date, list_bool_and([
        coalesce(value != -999, false) FOR value IN [
            t_2m, precip_1h, relative_humidity_2m, msl_pressure, dew_point_2m, wind_speed_2m,
            total_cloud_cover, weather_symbol_1h
        ]
    ]) AS whole
    FROM readings WHERE on_the_hour
),
days AS (SELECT generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY) FROM hourly),
wanted AS (SELECT *, unnest((FROM days))::DATE AS obs_date FROM active_places)
SELECT country, obs_date, 24 * count(DISTINCT [lat, lon]) AS expected, count(whole) AS present,
    count(*) FILTER (whole) AS complete, present / expected AS coverage
FROM wanted LEFT JOIN hourly USING (lat, lon, obs_date)
GROUP BY country, obs_date
