SELECT DISTINCT date_id, validdate AS date, year(utc)::INT AS year, month(utc)::INT AS month,
    day(utc)::INT AS day, dayname(utc) AS day_of_week
FROM merged
