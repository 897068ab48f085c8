SELECT feed, file_name, first(file_name) OVER same_content AS original_name, len(content) AS line_count
FROM (
    SELECT feed, file_id, file_name, landed_at, list(line_text ORDER BY line_text) AS content
    FROM feed_lines
    GROUP BY ALL
)
WINDOW same_content AS (PARTITION BY feed, content ORDER BY landed_at, file_id)
QUALIFY row_number() OVER same_content > 1
