WITH classes AS (
    SELECT file_id, CASE
        WHEN source_id IS NULL THEN 'no_id'
        WHEN NOT EXISTS (FROM staged AS s WHERE s.feed = l.feed AND s.source_id = l.source_id) THEN 'new'
        WHEN EXISTS (
            FROM staged AS s WHERE s.feed = l.feed AND s.source_id = l.source_id
            AND (s.currency_code, s.gateway_code, s.payment_method, s.payment_date, s.notification_date,
                s.debit_date, s.token_customer, s.is_credit, s.is_debit, s.is_fraud, s.amount)
            IS NOT DISTINCT FROM
                (l.currency_code, l.gateway_code, l.payment_method, l.payment_date, l.notification_date,
                l.debit_date, l.token_customer, l.is_credit, l.is_debit, l.is_fraud, l.amount)
        ) THEN 'repeated' ELSE 'changed' END AS class
    FROM landed_rows AS l
)
SELECT feed, file_name, count(*) FILTER (class = 'no_id') AS no_id, count(*) FILTER (class = 'new') AS new_rows,
    count(*) FILTER (class = 'repeated') AS repeated_rows, count(*) FILTER (class = 'changed') AS changed_rows
FROM feed_files LEFT JOIN classes USING (file_id)
GROUP BY file_id, feed, file_name
