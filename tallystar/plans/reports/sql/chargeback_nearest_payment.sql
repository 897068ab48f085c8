WITH charges AS (FROM match_rows WHERE feed = 'payments'),
unmatched AS (
    FROM match_rows ANTI JOIN charges USING (token_customer, paid_on, currency_code, amount)
    WHERE feed = 'chargebacks'
)
SELECT c.source_id AS chargebacks_id, c.token_customer, c.paid_on, c.currency_code, c.amount,
    p.source_id AS payment_id, p.amount AS payment_amount, (p.paid_on - c.paid_on)::INT AS day_gap
FROM unmatched AS c
LEFT JOIN charges AS p ON p.token_customer = c.token_customer AND p.currency_code = c.currency_code
    AND p.paid_on BETWEEN c.paid_on - 3 AND c.paid_on + 3 AND p.amount >= c.amount
QUALIFY 1 = row_number() OVER (PARTITION BY c.source_id, c.token_customer, c.paid_on, c.currency_code, c.amount
    ORDER BY p.amount, abs(day_gap), p.paid_on, p.source_id)
