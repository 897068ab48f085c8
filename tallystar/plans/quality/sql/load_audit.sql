SELECT folder, file_name, status, line_count, well_formed AS staged, non_blank - well_formed AS malformed,
    if(status = 'loaded', line_count - non_blank, 0) AS blank
FROM (
    SELECT folder, file_name,
        CASE WHEN folder NOT IN ('payments', 'chargebacks') THEN 'other_folder'
            WHEN NOT ends_with(file_name, '.csv') THEN 'other_suffix' ELSE 'loaded' END AS status,
        (SELECT count(*) FROM landed_lines WHERE file_id = f.file_id) AS line_count,
        (SELECT count(*) FROM feed_lines WHERE file_id = f.file_id) AS non_blank,
        (SELECT count(*) FROM landed_rows WHERE file_id = f.file_id) AS well_formed
    FROM landed_files AS f
)
