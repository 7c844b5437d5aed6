SELECT utc::DATE AS obs_date, count(*) AS history_rows, count(*) FILTER (tier = 2) AS pending_rows,
    max(load_timestamp) AS latest_load
FROM merged GROUP BY obs_date
