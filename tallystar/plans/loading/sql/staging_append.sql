SELECT feed, loaded_at::DATE AS load_day, count(*) AS row_count, count(DISTINCT source_id) AS distinct_ids,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM judged_rows
GROUP BY ALL
