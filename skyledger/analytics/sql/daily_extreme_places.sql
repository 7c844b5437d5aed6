WITH scored AS (
    SELECT *, unnest(['warmest', 'coldest']) AS kind, unnest([-temperature, temperature]) AS score
    FROM readings JOIN places USING (lat, lon) WHERE temperature IS NOT NULL
),
extremes AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY lat, lon, obs_date, kind ORDER BY score, validdate) = 1
)
SELECT country, obs_date, kind, (row_number() OVER ranking)::INT AS place, location_id, city,
    temperature, validdate AS reached_at
FROM extremes WINDOW ranking AS (PARTITION BY country, obs_date, kind ORDER BY score, location_id)
QUALIFY place <= 3
