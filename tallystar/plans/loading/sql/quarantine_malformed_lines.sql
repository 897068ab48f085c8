SELECT feed, file_name, line_text,
    CASE WHEN len(fields) < width THEN 'too_few_fields' WHEN len(fields) > width THEN 'too_many_fields'
        ELSE 'bad_number' END AS reason,
    column_name
FROM feed_lines
JOIN (SELECT DISTINCT feed, width FROM feed_columns) USING (feed)
LEFT JOIN (
    SELECT line_id, arg_min(column_name, place) AS column_name FROM feed_fields WHERE unreadable GROUP BY ALL
) USING (line_id)
WHERE len(fields) <> width OR column_name IS NOT NULL
