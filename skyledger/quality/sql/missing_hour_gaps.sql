WITH period AS (
    SELECT generate_series(min(micros), max(micros), 3600000000) FROM readings WHERE on_the_hour
),
expected AS (
    SELECT lat, lon, unnest(period) AS micros, period[1] AS opening, period[-1] AS closing
    FROM (SELECT *, (FROM period) AS period FROM active_places)
),
missing AS (
    SELECT *, micros - 3600000000 * row_number() OVER (PARTITION BY lat, lon ORDER BY micros) AS gap
    FROM expected ANTI JOIN readings USING (lat, lon, micros)
)
SELECT lat, lon, make_timestamptz(min(micros)) AS gap_start,
    make_timestamptz(max(micros)) AS gap_end, count(*) AS hours,
    CASE
        WHEN min(micros) = opening AND max(micros) = closing THEN 'never_loaded'
        WHEN min(micros) = opening THEN 'leading'
        WHEN max(micros) = closing THEN 'trailing'
        ELSE 'inner'
    END AS kind
FROM missing GROUP BY lat, lon, gap, opening, closing
