SELECT stage, currency_code, is_fraud, len(delays) AS chargebacks, list_avg(delays) AS mean_days,
    delays[(chargebacks + 1) // 2] AS p50_days, delays[(9 * chargebacks + 9) // 10] AS p90_days,
    delays[-1] AS max_days
FROM (
    SELECT stage, currency_code, is_fraud, list_sort(list((last_day - first_day)::INT)) AS delays
    FROM (
        SELECT *, unnest(['notify', 'debit']) AS stage, unnest([paid_on, notified_on]) AS first_day,
            unnest([notified_on, debited_on]) AS last_day
        FROM chargeback_rows
    )
    WHERE last_day >= first_day AND DATE '1900-01-01' NOT IN (first_day, last_day)
    GROUP BY ALL
)
