WITH ranked AS (
    SELECT *, (payment_date, notification_date, debit_date, currency_code, token_customer, amount, is_fraud)
            AS content,
        row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, debit_date DESC NULLS LAST,
            payment_date DESC NULLS LAST, notification_date DESC NULLS LAST, currency_code DESC NULLS LAST,
            token_customer DESC NULLS LAST, amount DESC NULLS LAST, is_fraud DESC) AS place
    FROM judged_rows
    WHERE feed = 'chargebacks' AND sound AND source_id IS NOT NULL
)
SELECT source_id AS chargebacks_id, payment_date, notification_date, debit_date, currency_code, token_customer,
    amount, is_fraud, loaded_at,
    CASE WHEN held IS NULL THEN 'inserted' WHEN held IS DISTINCT FROM content THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ranked
LEFT JOIN (SELECT source_id, arg_min(content, place) AS held FROM ranked WHERE is_staged GROUP BY ALL)
    USING (source_id)
WHERE place = 1
