WITH settings AS (
    SELECT map(list(parameter_name), list(text)) AS setting
    FROM (
        SELECT parameter_name, coalesce(first(parameter_value ORDER BY id DESC), '') AS text
        FROM configuration_parameters
        WHERE active = 'Yes' AND parameter_name IS NOT NULL GROUP BY parameter_name
    )
),
bounds AS (
    SELECT TIMESTAMP '2025-02-03 16:00:00' AS now,
        if(setting['start_datetime_UTC'] IS NOT NULL AND setting['end_datetime_UTC'] IS NOT NULL,
           [date_trunc('hour', try_strptime(setting[name], '%Y-%m-%d %H:%M:%S'))
            FOR name IN ['start_datetime_UTC', 'end_datetime_UTC']],
           [now - to_hours(try_cast(setting['default_time_interval_hours'] AS INT)), now]) AS ends
    FROM settings
),
hours AS (
    SELECT generate_series(ends[1], ends[2], INTERVAL 1 HOUR) FROM bounds
    WHERE ends[1] < now AND ends[2] <= now
),
codes AS (
    SELECT list(concat_ws('_', dataitem_name, dataitem_frequency) || ':' || dataitem_unit
                ORDER BY id)
    FROM data_parameters WHERE active = 'Yes' AND dataitem_unit IS NOT NULL
)
SELECT lat, lon, hour AT TIME ZONE 'UTC' AS validdate,
    generate_subscripts(codes, 1)::INT AS parameter_no, unnest(codes) AS parameter_code, listings
FROM (SELECT *, unnest((FROM hours)) AS hour, (FROM codes) AS codes FROM active_places)
