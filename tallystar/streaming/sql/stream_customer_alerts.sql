WITH cases AS (
    SELECT token_customer, chargebacks_id, min(notified_on) AS case_day
    FROM chargeback_rows
    WHERE chargebacks_id IS NOT NULL AND notified_on IS NOT NULL
    GROUP BY ALL
)
SELECT token_customer, min(case_day) FILTER (recent >= 3) AS first_alert_on, max(recent) AS peak_cases,
    count(*) AS total_cases
FROM (
    SELECT token_customer, c.chargebacks_id, c.case_day, count(*) AS recent
    FROM cases AS c JOIN cases AS earlier USING (token_customer)
    WHERE c.case_day - earlier.case_day BETWEEN 0 AND 29
    GROUP BY ALL
)
GROUP BY ALL
HAVING peak_cases >= 3
