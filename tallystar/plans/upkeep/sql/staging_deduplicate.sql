SELECT feed, loaded_at::DATE AS load_day, count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_kept,
    count(*) FILTER (place > 1) AS rows_removed
FROM (
    SELECT feed, loaded_at, row_number() OVER (
        PARTITION BY feed, source_id, currency_code, gateway_code, payment_method, payment_date,
            notification_date, debit_date, token_customer, is_credit, is_debit, is_fraud, amount
        ORDER BY loaded_at) AS place
    FROM staged
)
GROUP BY ALL
