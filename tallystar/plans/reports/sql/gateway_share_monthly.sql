WITH counts AS (
    SELECT currency_code, date_trunc('month', paid_on)::DATE AS payment_month, gateway_code, count(*) AS payments
    FROM payment_rows
    WHERE loadable AND listed_currency IS NOT NULL
    GROUP BY ALL
)
SELECT c.*, c.payments / sum(c.payments) OVER (PARTITION BY c.currency_code, c.payment_month) AS share,
    (rank() OVER (PARTITION BY c.currency_code, c.payment_month ORDER BY c.payments DESC))::INT AS share_rank,
    c.payments / earlier.payments - 1 AS growth
FROM counts AS c
LEFT JOIN counts AS earlier ON earlier.currency_code = c.currency_code
    AND earlier.gateway_code IS NOT DISTINCT FROM c.gateway_code
    AND earlier.payment_month + INTERVAL 1 MONTH = c.payment_month
