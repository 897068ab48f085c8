WITH daily AS (
    SELECT token_customer, currency_code, paid_on, count(*) AS n, coalesce(sum(money), 0) AS money
    FROM payment_rows
    GROUP BY ALL
)
SELECT token_customer, currency_code, d.paid_on, d.n AS payments,
    (sum(e.n) FILTER (d.paid_on - e.paid_on < 7))::BIGINT AS payments_7d,
    (sum(e.money) FILTER (d.paid_on - e.paid_on < 7))::DOUBLE AS amount_7d,
    (sum(e.n) FILTER (d.paid_on - e.paid_on < 30))::BIGINT AS payments_30d,
    (sum(e.money) FILTER (d.paid_on - e.paid_on < 30))::DOUBLE AS amount_30d,
    min(nullif(d.paid_on - e.paid_on, 0))::INT AS days_since_previous
FROM daily AS d JOIN daily AS e USING (token_customer, currency_code)
WHERE e.paid_on <= d.paid_on
GROUP BY ALL
