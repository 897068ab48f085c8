SELECT feed, source_id, count(*) AS occurrences,
    count(DISTINCT (currency_code, gateway_code, payment_method, payment_date, notification_date, debit_date,
        token_customer, is_credit, is_debit, is_fraud, amount)) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM staged
GROUP BY ALL
HAVING count(*) > 1 OR source_id IS NULL
