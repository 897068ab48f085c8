WITH cases AS (
    SELECT token_customer, min(notified_on) AS fraud_on
    FROM chargeback_rows
    WHERE is_fraud = 't' AND chargebacks_id IS NOT NULL
    GROUP BY token_customer, chargebacks_id
)
SELECT payment_id, token_customer, paid_on, currency_code, amount, count(*) AS prior_frauds,
    max(fraud_on) AS last_fraud_on
FROM (SELECT *, row_number() OVER () AS line FROM payment_rows) JOIN cases USING (token_customer)
WHERE fraud_on < paid_on
GROUP BY line, payment_id, token_customer, paid_on, currency_code, amount
