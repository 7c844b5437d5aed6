WITH texts AS (
    SELECT 'configuration_parameters' AS table_name, * FROM configuration_parameters
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'location_parameters', * FROM (SELECT id, city, country, active FROM location_parameters)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'data_parameters', * FROM data_parameters
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'weather_conditions', * FROM weather_conditions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT table_name, id, column_name, nullif(text, '') AS text_value, NULL::DOUBLE AS number_value
FROM texts
UNION ALL SELECT 'location_parameters', id, 'latitude', NULL, latitude FROM location_parameters
UNION ALL SELECT 'location_parameters', id, 'longitude', NULL, longitude FROM location_parameters
