WITH counts AS (
    SELECT file_id, count(*) AS data_lines,
        count(*) FILTER (len(string_split(line, ',')) != width) AS ragged_lines
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND line != ''
    GROUP BY file_id
)
SELECT file_id, if(csv_text != '', status, 'empty') AS status,
    if(csv_text != '', culprit, NULL) AS culprit,
    coalesce(data_lines, 0) AS data_lines, coalesce(ragged_lines, 0) AS ragged_lines,
    (
        SELECT min(earlier.file_id) FROM landed_files earlier
        WHERE earlier.csv_text = nullif(file.csv_text, '') AND earlier.file_id < file.file_id
    ) AS copy_of
FROM landed_files file LEFT JOIN headers USING (file_id) LEFT JOIN counts USING (file_id)
