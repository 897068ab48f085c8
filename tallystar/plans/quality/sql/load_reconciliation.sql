SELECT feed, loaded_at::DATE AS load_day, currency_code, count(*) AS staged_rows,
    count(*) FILTER (loadable) AS fact_rows, count(*) FILTER (NOT loadable) AS reject_rows,
    coalesce(sum(money), 0)::DOUBLE AS staged_amount,
    coalesce(sum(money) FILTER (loadable), 0)::DOUBLE AS fact_amount,
    coalesce(sum(money) FILTER (NOT loadable), 0)::DOUBLE AS reject_amount
FROM staged
GROUP BY ALL
