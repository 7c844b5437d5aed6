WITH judged AS MATERIALIZED (
    SELECT *, ln(humidity / 100) + 17.62 * temperature / (243.12 + temperature) AS g
    FROM readings WHERE humidity > 0
)
SELECT lat, lon, validdate, temperature, humidity, dew_point,
    243.12 * g / (17.62 - g) AS expected_dew_point, dew_point - expected_dew_point AS deviation
FROM judged WHERE abs(deviation) > 2.25
