SELECT r.lat, r.lon, r.validdate, r.temperature,
    b.temperature AS hour_before, a.temperature AS hour_after,
    r.temperature - (b.temperature + a.temperature) / 2 AS deviation
FROM readings r
JOIN readings b ON (b.lat, b.lon, b.micros) = (r.lat, r.lon, r.micros - 3600000000)
JOIN readings a ON (a.lat, a.lon, a.micros) = (r.lat, r.lon, r.micros + 3600000000)
WHERE round(r.temperature - greatest(b.temperature, a.temperature), 9) > 8 AND deviation > 0
    OR round(least(b.temperature, a.temperature) - r.temperature, 9) > 8 AND deviation < 0
