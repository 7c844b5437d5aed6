SELECT * EXCLUDE (tier, date_id, location_id, utc) RENAME (symbol AS weather_condition_id)
FROM merged
