WITH windy AS (
    SELECT lat, lon, validdate, max(wind_speed_2m) AS speed,
        coalesce(epoch_us(validdate) - epoch_us(lag(validdate) OVER series) > 7200e6, true) AS opens
    FROM keyed WHERE wind_speed_2m_unit = 'kmh' AND wind_speed_2m BETWEEN 40 AND 400
    GROUP BY lat, lon, validdate WINDOW series AS (PARTITION BY lat, lon ORDER BY validdate)
)
SELECT lat, lon, min(validdate) AS alert_start, max(validdate) AS alert_end,
    count(*) AS windy_times, max(speed) AS peak_wind_speed
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY lat, lon ORDER BY validdate) AS alert FROM windy)
GROUP BY lat, lon, alert
