SELECT feed, file_name, count(*) AS row_count, count(DISTINCT source_id) AS distinct_ids,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM landed
GROUP BY ALL
