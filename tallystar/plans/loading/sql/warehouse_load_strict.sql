SELECT feed, file_name, line_count, line_count - sound_rows AS violations, violations = 0 AS accepted,
    if(accepted, loadable_rows, 0) AS facts, if(accepted, sound_rows - loadable_rows, 0) AS undated
FROM (
    SELECT feed, file_name,
        (SELECT count(*) FROM feed_lines WHERE file_id = f.file_id) AS line_count,
        (SELECT count(*) FROM landed WHERE file_id = f.file_id AND sound) AS sound_rows,
        (SELECT count(*) FROM landed WHERE file_id = f.file_id AND loadable) AS loadable_rows
    FROM feed_files AS f
)
