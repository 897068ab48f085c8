WITH paying AS (
    SELECT token_customer, paid_on,
        date_trunc('month', min(paid_on) OVER (PARTITION BY token_customer))::DATE AS cohort_month
    FROM payment_rows
    WHERE token_customer IS NOT NULL AND paid_on IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, paid_on)::INT AS months_after, cohort_size,
    count(DISTINCT token_customer) AS active, active / cohort_size AS retention
FROM paying
JOIN (SELECT cohort_month, count(DISTINCT token_customer) AS cohort_size FROM paying GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_after, cohort_size
