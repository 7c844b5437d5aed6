SELECT md5(id::VARCHAR) AS weather_condition_id, condition_description, time_of_day
FROM weather_conditions
