WITH settings AS (
    SELECT parameter_name AS name, coalesce(last(parameter_value ORDER BY id), '') AS value
    FROM configuration_parameters WHERE active = 'Yes' GROUP BY ALL
),
bounds AS (
    SELECT name, date_trunc('hour', try_strptime(value, '%Y-%m-%d %H:%M:%S')) AS bound
    FROM settings WHERE name IN ('start_datetime_UTC', 'end_datetime_UTC')
),
state AS (
    SELECT (SELECT count(*) FROM weather_pending) AS pending_rows,
        (SELECT max(validdate) FROM weather_raw) AS stored_mark,
        (SELECT max(validdate) FROM (FROM weather_raw UNION ALL FROM weather_pending)) AS mark,
        (SELECT count(*) = 2 FROM bounds) AS explicit,
        (SELECT epoch_us(bound) FROM bounds WHERE name LIKE 'start%') AS first_bound,
        (SELECT epoch_us(bound) FROM bounds WHERE name LIKE 'end%') AS last_bound,
        (SELECT value::BIGINT FROM settings WHERE name = 'default_time_interval_hours'
            AND regexp_full_match(value, '\+?\d+')) AS default_hours,
        (SELECT count(*) FROM active_places) AS coordinates,
        (SELECT coalesce(string_agg(name || ':' || unit, ',' ORDER BY id), '')
            FROM winning_parameters) AS parameter_codes,
        epoch_us(TIMESTAMP '2025-02-03 16:00:00') AS now
),
decided AS (
    SELECT *,
        CASE WHEN explicit THEN 'explicit' WHEN mark IS NULL THEN 'initial' ELSE 'incremental' END
            AS mode,
        if(explicit, first_bound,
           coalesce(epoch_us(mark) + 3600000000, now - default_hours * 3600000000)) AS first,
        if(explicit, last_bound, now) AS last,
        CASE
            WHEN first IS NULL OR last IS NULL THEN 'bad_setting'
            WHEN explicit AND first > last THEN 'inverted'
            WHEN last > now THEN 'future'
            WHEN first >= now THEN 'nothing_new'
            ELSE 'load'
        END AS outcome
    FROM state
)
SELECT pending_rows, stored_mark, mark, mode, outcome,
    if(outcome = 'load', make_timestamptz(first), NULL) AS window_start,
    if(outcome = 'load', make_timestamptz(last), NULL) AS window_end,
    if(outcome = 'load', (last - first) // 3600000000 + 1, 0) AS hours,
    coordinates, parameter_codes, if(parameter_codes = '', 0, hours * coordinates) AS expected_rows
FROM decided
