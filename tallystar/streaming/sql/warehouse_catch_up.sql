SELECT feed, payment_date, count(*) AS staged_rows, count(*) FILTER (loadable) AS facts,
    count(*) FILTER (loadable) AS distinct_keys, count(*) FILTER (NOT loadable) AS rejects
FROM judged_rows
GROUP BY ALL
