SELECT feed, file_name, count(line_text) AS line_count, coalesce(sum(strlen(line_text)), 0)::BIGINT AS text_bytes
FROM feed_files LEFT JOIN landed_lines USING (file_id)
GROUP BY ALL
