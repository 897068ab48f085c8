SELECT *, chargebacks / payments AS rate
FROM (
    SELECT payment_month, currency_code, months_after, payments,
        (SELECT count(DISTINCT chargebacks_id) FROM chargeback_rows
         WHERE currency_code = v.currency_code AND date_trunc('month', paid_on) = payment_month
            AND date_diff('month', payment_month, notified_on) BETWEEN 0 AND months_after) AS chargebacks
    FROM (
        SELECT date_trunc('month', paid_on)::DATE AS payment_month, currency_code,
            count(DISTINCT payment_id) AS payments, unnest(range(7))::INT AS months_after
        FROM payment_rows
        WHERE payment_id IS NOT NULL AND paid_on IS NOT NULL AND currency_code IS NOT NULL
        GROUP BY payment_month, currency_code
    ) AS v
    WHERE payment_month + to_months(months_after) <= (SELECT max(loaded_at) FROM stg_payments)
)
