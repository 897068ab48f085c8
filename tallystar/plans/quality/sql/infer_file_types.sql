SELECT feed, file_name, column_name, null_count, inferred_type,
    inferred_type <> first(inferred_type) OVER (PARTITION BY feed, column_name ORDER BY landed_at, file_id)
        AS drifts
FROM (
    SELECT file_id, column_name, count(*) - count(field) AS null_count,
        CASE WHEN count(*) = count(TRY_CAST(numeral AS BIGINT)) FILTER (NOT regexp_matches(numeral, '[.eE]'))
            THEN 'bigint' WHEN count(field) = count(numeral) THEN 'double' ELSE 'string' END AS inferred_type
    FROM feed_fields
    GROUP BY ALL
) JOIN feed_files USING (file_id)
