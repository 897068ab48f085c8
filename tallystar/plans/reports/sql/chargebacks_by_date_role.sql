SELECT date_role, year(role_day) AS anio, month(role_day) AS mes, listed_currency AS currency_code,
    count(*) AS chargebacks, coalesce(sum(money), 0)::DOUBLE AS amount,
    count(*) FILTER (is_fraud = 't') AS frauds,
    coalesce(sum(money) FILTER (is_fraud = 't'), 0)::DOUBLE AS fraud_amount
FROM (
    SELECT *, unnest(['payment', 'notification', 'debit']) AS date_role,
        unnest([paid_on, notified_on, debited_on]) AS role_day
    FROM chargeback_rows
    WHERE loadable
)
GROUP BY ALL
