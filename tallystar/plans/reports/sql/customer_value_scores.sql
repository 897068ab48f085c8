SELECT * EXCLUDE (spend), spend::DOUBLE AS amount,
    (1 + 5 * (rank() OVER (peers ORDER BY last_paid) - 1) // count(*) OVER peers)::INT AS recency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY payments) - 1) // count(*) OVER peers)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY spend) - 1) // count(*) OVER peers)::INT AS spend_score
FROM (
    SELECT currency_code, token_customer, max(paid_on) AS last_paid, count(*) AS payments,
        coalesce(sum(money), 0) AS spend
    FROM payment_rows
    WHERE paid_on IS NOT NULL AND token_customer IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY currency_code)
