WITH ranked AS (
    SELECT *,
        (currency_code, gateway_code, payment_method, payment_date, token_customer, is_credit, is_debit, amount)
            AS content,
        row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC, currency_code DESC,
            gateway_code DESC NULLS LAST, payment_method DESC NULLS LAST, payment_date DESC NULLS LAST,
            token_customer DESC NULLS LAST, is_credit DESC, is_debit DESC, amount DESC NULLS LAST) AS place
    FROM judged_rows
    WHERE feed = 'payments' AND sound AND source_id IS NOT NULL AND currency_code IS NOT NULL
)
SELECT source_id AS payment_id, currency_code, gateway_code, payment_method, payment_date, token_customer,
    is_credit, is_debit, amount, loaded_at,
    CASE WHEN held IS NULL THEN 'inserted' WHEN held IS DISTINCT FROM content THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ranked
LEFT JOIN (SELECT source_id, arg_min(content, place) AS held FROM ranked WHERE is_staged GROUP BY ALL)
    USING (source_id)
WHERE place = 1
