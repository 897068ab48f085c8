SELECT token_customer,
    count(*) FILTER (feed = 'payments') AS payments,
    count(*) FILTER (feed = 'chargebacks') AS chargebacks,
    count(*) FILTER (is_fraud = 't') AS frauds,
    min(paid_on) FILTER (feed = 'payments') AS first_paid,
    max(paid_on) FILTER (feed = 'payments') AS last_paid,
    main_currency
FROM staged
LEFT JOIN (
    SELECT token_customer, currency_code AS main_currency
    FROM stg_payments
    WHERE currency_code IS NOT NULL
    GROUP BY token_customer, currency_code
    QUALIFY row_number() OVER (PARTITION BY token_customer ORDER BY count(*) DESC, currency_code) = 1
) USING (token_customer)
WHERE token_customer IS NOT NULL
GROUP BY token_customer, main_currency
