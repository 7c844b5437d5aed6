SELECT * EXCLUDE (tier, date_id, location_id, utc) RENAME (symbol AS weather_condition_id),
    /* A lower bound for a day of over 3,000,000 input rows, which several tasks write. */
    count(DISTINCT load_timestamp) OVER utc_day AS files_before,
    least(files_before, ceil(count(*) OVER utc_day / 2000000)::BIGINT) AS files_after
FROM stored
WINDOW utc_day AS (PARTITION BY utc::DATE)
