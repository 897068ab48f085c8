WITH complete AS (
    SELECT DISTINCT payment_id, token_customer, paid_on, payment_date, currency_code, amount,
        coalesce(payment_method IN ('REFUND', 'ANNULMENT'), false) AS reverses
    FROM payment_rows
    WHERE payment_id IS NOT NULL AND token_customer IS NOT NULL AND currency_code IS NOT NULL
        AND paid_on IS NOT NULL AND money IS NOT NULL
)
SELECT r.payment_id AS refund_id, r.token_customer, r.paid_on AS refunded_on, r.currency_code, r.amount,
    p.payment_id, p.paid_on,
    EXISTS (FROM stg_chargebacks AS c WHERE c.token_customer = p.token_customer AND c.amount = p.amount
        AND c.payment_date = p.payment_date AND c.currency_code = p.currency_code) AS also_disputed
FROM (FROM complete WHERE reverses) AS r
LEFT JOIN (FROM complete WHERE NOT reverses) AS p ON p.token_customer = r.token_customer
    AND p.currency_code = r.currency_code AND p.amount = abs(r.amount)
    AND p.paid_on BETWEEN r.paid_on - 90 AND r.paid_on
QUALIFY 1 = row_number() OVER (PARTITION BY r.payment_id, r.token_customer, r.paid_on, r.currency_code, r.amount
    ORDER BY p.paid_on DESC, p.payment_id DESC)
