SELECT currency_code,
    CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60'
        WHEN age BETWEEN 61 AND 90 THEN '61-90' WHEN age > 90 THEN '91+' ELSE 'unknown' END AS age_band,
    count(*) AS cases, count(*) FILTER (fraud) AS frauds, coalesce(sum(money), 0)::DOUBLE AS amount
FROM (
    SELECT currency_code, (SELECT max(loaded_at)::DATE FROM stg_chargebacks) - min(notified_on) AS age,
        bool_or(is_fraud = 't') AS fraud, max(money) AS money
    FROM chargeback_rows
    WHERE chargebacks_id IS NOT NULL
    GROUP BY chargebacks_id, currency_code
    HAVING bool_and(debited_on = DATE '1900-01-01')
)
GROUP BY ALL
