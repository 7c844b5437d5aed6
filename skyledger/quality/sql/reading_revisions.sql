SELECT lat, lon, validdate, load_timestamp, measure,
    lag(load_timestamp) OVER loads AS previous_load,
    lag(value) OVER loads AS old_value, value AS new_value,
    lag(unit) OVER loads AS old_unit, unit AS new_unit
FROM delivered_cells
WINDOW loads AS (PARTITION BY lat, lon, validdate, measure ORDER BY load_timestamp)
QUALIFY previous_load IS NOT NULL
    AND (old_value IS DISTINCT FROM new_value OR old_unit IS DISTINCT FROM new_unit)
