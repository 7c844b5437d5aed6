WITH present AS (
    SELECT utc, count(*) AS coordinates
    FROM readings SEMI JOIN active_places USING (lat, lon) WHERE on_the_hour GROUP BY utc
),
calendar AS (
    SELECT unnest(generate_series(min(utc), max(utc), INTERVAL 1 HOUR)) AS utc,
        (SELECT count(*) FROM active_places) AS wanted
    FROM present
),
thin AS (
    SELECT utc, wanted - coalesce(coordinates, 0) AS missing,
        utc - row_number() OVER (ORDER BY utc) * INTERVAL 1 HOUR AS run
    FROM calendar LEFT JOIN present USING (utc)
    WHERE coalesce(coordinates, 0) < wanted * 0.5
)
SELECT min(utc)::VARCHAR AS start_datetime_utc, max(utc)::VARCHAR AS end_datetime_utc,
    count(*) AS hours, sum(missing)::BIGINT AS missing_observations
FROM thin GROUP BY run
