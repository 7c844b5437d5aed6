SELECT md5(coalesce(north.text, '_null_') || '|' || coalesce(east.text, '_null_')) AS location_id,
    latitude, longitude, city, country
FROM location_parameters
LEFT JOIN spellings north ON north.degrees = latitude
LEFT JOIN spellings east ON east.degrees = longitude
