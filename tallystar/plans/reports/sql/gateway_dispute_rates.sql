SELECT *, disputed / payments AS dispute_rate, frauds / payments AS fraud_rate
FROM (
    SELECT gateway_code, payment_method, count(*) AS payments, count(fraud_rows) AS disputed,
        count(*) FILTER (fraud_rows > 0) AS frauds
    FROM payment_rows
    LEFT JOIN (
        SELECT token_customer, payment_date, currency_code, amount, count(*) FILTER (is_fraud = 't') AS fraud_rows
        FROM stg_chargebacks
        GROUP BY ALL
    ) USING (token_customer, payment_date, currency_code, amount)
    WHERE paid_on IS NOT NULL AND money IS NOT NULL AND amount > 0
    GROUP BY ALL
)
