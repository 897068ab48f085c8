SELECT feed, column_name, value_text, count(*) AS row_count
FROM (
    SELECT feed,
        unnest(['currency_code', 'gateway_code', 'payment_method',
                'payment_date', 'notification_date', 'debit_date']) AS column_name,
        unnest([currency_code, gateway_code, payment_method,
                payment_date::VARCHAR, notification_date::VARCHAR, debit_date::VARCHAR]) AS value_text,
        unnest([listed_currency, listed_gateway, listed_method, NULL, NULL, NULL]) AS listed_code,
        unnest([NULL, NULL, NULL, paid_on, notified_on, debited_on]) AS own_day
    FROM staged
)
WHERE value_text IS NOT NULL AND listed_code IS NULL AND NOT EXISTS (FROM stored_dates WHERE fecha = own_day)
GROUP BY ALL
