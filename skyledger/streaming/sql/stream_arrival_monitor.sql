WITH delays AS (
    SELECT record_id, floor((epoch_us(landed_at) - epoch_us(instant)) / 1e6)::BIGINT AS delay
    FROM members WHERE key = 'validdate'
)
SELECT date_trunc('hour', landed_at) AS hour_start, count(*) AS deliveries,
    count(DISTINCT record_id) AS records,
    count(DISTINCT record_id) FILTER (delay IS NULL) AS undated,
    count(DISTINCT record_id) FILTER (delay > 7200) AS late, max(delay) AS max_delay_seconds
FROM landed_records LEFT JOIN delays USING (record_id) GROUP BY hour_start
