WITH triggers AS (
    SELECT run_id, date_trunc('hour', triggered_at) AS now,
        (SELECT max(validdate) FROM weather_raw WHERE load_timestamp < triggered_at) AS mark,
        start_datetime_utc IS NOT NULL AND end_datetime_utc IS NOT NULL AS explicit,
        [
            if(regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
               date_trunc('hour', try_strptime(text, '%Y-%m-%d %H:%M:%S')), NULL)
            FOR text IN [start_datetime_utc, end_datetime_utc]
        ] AS bounds,
        if(regexp_full_match(default_time_interval_hours, '\d{1,6}'),
           try_cast(default_time_interval_hours AS INT), NULL) AS default_hours
    FROM run_triggers
),
decided AS (
    SELECT *, if(explicit, 'explicit', if(mark IS NULL, 'initial', 'incremental')) AS mode,
        CASE mode
            WHEN 'explicit' THEN bounds[1]
            WHEN 'initial' THEN now - to_hours(default_hours)
            ELSE make_timestamp(epoch_us(mark)) + INTERVAL 1 HOUR
        END AS first_hour,
        if(explicit, bounds[2], now) AS last_hour,
        CASE
            WHEN first_hour IS NULL OR last_hour IS NULL THEN 'bad_setting'
            WHEN explicit AND first_hour > last_hour THEN 'inverted'
            WHEN explicit AND last_hour > now THEN 'future'
            WHEN first_hour >= now THEN 'nothing_new'
            ELSE 'load'
        END AS outcome
    FROM triggers
)
SELECT run_id, mark, mode, outcome,
    if(outcome = 'load', first_hour AT TIME ZONE 'UTC', NULL) AS window_start,
    if(outcome = 'load', last_hour AT TIME ZONE 'UTC', NULL) AS window_end,
    if(outcome = 'load', len(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)), 0) AS hours
FROM decided
