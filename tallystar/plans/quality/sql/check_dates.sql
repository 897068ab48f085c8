SELECT feed, source_id, column_name, date_number,
    CASE WHEN own_day IS NULL THEN 'invalid' WHEN own_day > loaded_at::DATE THEN 'future'
        WHEN too_early THEN 'out_of_order' END AS finding
FROM (
    SELECT *, 'payment_date' AS column_name, payment_date AS date_number, paid_on AS own_day, false AS too_early
    FROM staged
    UNION ALL
    SELECT *, 'notification_date', notification_date, notified_on, notified_on < paid_on FROM staged
    UNION ALL
    SELECT *, 'debit_date', debit_date, debited_on, debited_on < paid_on OR debited_on < notified_on
    FROM staged WHERE debit_date NOT IN (0, 19000101)
)
WHERE date_number IS NOT NULL AND finding IS NOT NULL
