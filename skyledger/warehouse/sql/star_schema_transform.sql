WITH runs AS (SELECT unnest([1, 2]) AS run_no),
sizes AS (
    SELECT run_no,
        (SELECT count(DISTINCT weather_data_id) FROM candidates WHERE tier <= run_no) AS facts,
        (SELECT count(DISTINCT date_id) FROM candidates WHERE tier <= run_no) AS times
    FROM runs
)
SELECT run_no, 'weather_raw_p' AS table_name, 'pstaging' AS layer, facts AS row_count,
    facts AS key_count
FROM sizes
UNION ALL SELECT run_no, 'f_weather_data', 'marts', facts, facts FROM sizes
UNION ALL SELECT run_no, 'd_date', 'marts', times, times FROM sizes
UNION ALL
SELECT unnest([1, 2]), 'd_location', 'marts', count(*), count(DISTINCT [latitude, longitude])
FROM location_parameters
UNION ALL
SELECT unnest([1, 2]), 'd_unit', 'marts', count(DISTINCT [dataitem_unit, unit_name]),
    count(DISTINCT [dataitem_unit])
FROM data_parameters
UNION ALL
SELECT unnest([1, 2]), 'd_weather_condition', 'marts', count(*), count(DISTINCT id)
FROM weather_conditions
