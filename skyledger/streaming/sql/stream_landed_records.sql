SELECT * EXCLUDE record_id, record_id FROM accepted_messages
QUALIFY row_number() OVER (
    PARTITION BY lat, lon, validdate ORDER BY load_timestamp DESC, record_id DESC
) = 1
