SELECT *,
    EXISTS (FROM chargeback_rows AS c WHERE c.token_customer = p.token_customer AND c.paid_on = p.paid_on
        AND c.currency_code = p.currency_code AND c.amount = p.amount) AS disputed
FROM (
    SELECT token_customer, paid_on, currency_code, amount, count(DISTINCT payment_id) AS charges,
        min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id
    FROM payment_rows
    WHERE token_customer IS NOT NULL AND currency_code IS NOT NULL AND paid_on IS NOT NULL
        AND money IS NOT NULL AND amount > 0 AND coalesce(payment_method NOT IN ('REFUND', 'ANNULMENT'), true)
    GROUP BY ALL
    HAVING charges >= 2
) AS p
