WITH dangling AS (
    SELECT 'location' AS reference, latitude AS lat, longitude AS lon, validdate
    FROM stored
    ANTI JOIN places ON latitude IS NOT DISTINCT FROM lat AND longitude IS NOT DISTINCT FROM lon
    UNION ALL BY NAME
    SELECT 'condition' AS reference, symbol, validdate
    FROM stored ANTI JOIN weather_conditions ON id = symbol
    UNION ALL BY NAME
    SELECT replace(unit_column, '_unit', '') AS reference, unit, validdate
    FROM (FROM stored UNPIVOT INCLUDE NULLS (unit FOR unit_column IN (COLUMNS('_unit$'))))
    ANTI JOIN data_parameters ON unit IS NOT DISTINCT FROM dataitem_unit
)
SELECT reference, lat, lon, symbol, unit, count(*) AS facts, min(validdate) AS first_seen,
    max(validdate) AS last_seen
FROM dangling GROUP BY ALL
