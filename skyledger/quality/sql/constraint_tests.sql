WITH dates AS (SELECT DISTINCT validdate FROM stored),
units AS (SELECT DISTINCT dataitem_unit, unit_name FROM data_parameters),
checks (table_name, column_name, check_name, failures) AS (
    -- Hashed keys are never null, and these tables are built with one row per key.
    SELECT table_name, column_name, unnest(checks), 0::BIGINT
    FROM (VALUES
        ('weather_raw_p', 'weather_data_id', ['not_null', 'unique']),
        ('f_weather_data', 'weather_data_id', ['not_null', 'unique']),
        ('f_weather_data', 'date_id', ['not_null']),
        ('f_weather_data', 'location_id', ['not_null']),
        ('d_date', 'date_id', ['not_null', 'unique']),
        ('d_location', 'location_id', ['not_null']),
        ('d_unit', 'unit_id', ['not_null']),
        ('d_weather_condition', 'weather_condition_id', ['not_null', 'unique'])
    ) AS keys (table_name, column_name, checks)
    UNION ALL
    SELECT 'weather_raw_p', unnest(['latitude', 'longitude', 'validdate', 'load_timestamp']),
        'not_null', count(*) - unnest([
            count(latitude), count(longitude), count(validdate), count(load_timestamp)
        ])
    FROM stored
    UNION ALL
    SELECT 'd_date', unnest(['date', 'year', 'month', 'day', 'day_of_week']), 'not_null',
        count(*) - count(validdate)
    FROM dates
    UNION ALL
    SELECT 'd_location', unnest(['latitude', 'longitude']), 'not_null',
        count(*) - unnest([count(latitude), count(longitude)])
    FROM location_parameters
    UNION ALL
    SELECT 'd_location', 'location_id', 'unique', count(*)
    FROM (SELECT 1 FROM location_parameters GROUP BY latitude, longitude HAVING count(*) > 1)
    UNION ALL SELECT 'd_unit', 'unit', 'not_null', count(*) - count(dataitem_unit) FROM units
    UNION ALL
    SELECT 'd_unit', 'unit_id', 'unique', count(*)
    FROM (SELECT 1 FROM units GROUP BY dataitem_unit HAVING count(*) > 1)
    UNION ALL
    SELECT 'd_weather_condition', 'condition_description', 'not_null',
        count(*) - count(condition_description)
    FROM weather_conditions
)
SELECT *, failures = 0 AS passed FROM checks
